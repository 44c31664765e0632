"""Dimension and fact tables, built from ad rows and sales rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adtally.cleaning.rows import AD_METRICS, ROW_RATIOS, row_ratio
from adtally.functions.calendar import CALENDAR_FIELDS, calendar_columns
from adtally.operators.frames import union_all
from adtally.operators.joins import (
    JoinFigures,
    get_broadcast_threshold,
    lookup_join,
    measure_size_in_memory,
)
from adtally.operators.months import MonthSizes, repartition_small_months, month_sizes
from adtally.operators.ordering import number_rows

CAMPAIGN_LABELS = ("brand", "campaign_name", "status", "region")
CAMPAIGN_KEY_ORDER = ("brand", "campaign_name", "region", "status")
CHANNEL_LABELS = ("brand", "sales_channel")
SALES_COLUMNS = (
    "order_id",
    "brand",
    "region",
    "total_sales_inr",
    "returns_inr",
    "total_orders",
    "net_revenue_inr",
)
_LABEL_HASH_COLUMNS = ("_label_key_1", "_label_key_2")


def observed_dates(*dfs: DataFrame) -> DataFrame:
    return union_all(df.select("date_id") for df in dfs).distinct()


def dim_date(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the date dimension shared by both fact tables from the dates in either. Gaps are not filled."""
    return observed_dates(ads, sales).selectExpr(
        "date_id", *calendar_columns(*CALENDAR_FIELDS)
    )


def dim_campaign(ads: DataFrame) -> DataFrame:
    """Build the campaign dimension, with surrogate keys from 1 ordered by brand, name, region and status."""
    return number_rows(
        ads.selectExpr(*CAMPAIGN_LABELS).distinct(), CAMPAIGN_KEY_ORDER, "campaign_id"
    )


def dim_channel(sales: DataFrame) -> DataFrame:
    """Build the channel dimension, with surrogate keys from 1 ordered by brand and sales channel."""
    return number_rows(
        sales.selectExpr(*CHANNEL_LABELS).distinct(), CHANNEL_LABELS, "channel_id"
    )


def with_row_id(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add a unique row ID. Call this after the last shuffle, or a recomputed task could produce duplicate IDs."""
    return df.selectExpr(f"monotonically_increasing_id() + {start:d}L AS {name}", "*")


def with_dimension_key(
    df: DataFrame,
    dimension: DataFrame,
    labels: Sequence[str],
    label_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``dimension`` on ``labels`` to add its surrogate key.

    A 128-bit hash replaces the labels as the join key to reduce shuffle size, and the dimension restores them. Pass
    ``label_counts``, with an approximate ``row_count`` per label combination, to avoid an extra scan of ``df``.
    """
    hash_exprs = [
        f"xxhash64({seed}, {', '.join(labels)}) AS {name}"
        for seed, name in enumerate(_LABEL_HASH_COLUMNS)
    ]

    def add_hash(input_df: DataFrame) -> DataFrame:
        return input_df.filter(
            " AND ".join(f"{label} IS NOT NULL" for label in labels)
        ).selectExpr("*", *hash_exprs)

    facts = add_hash(df).drop(*labels)
    lookup = add_hash(dimension)
    stats = None
    if label_counts is not None:
        stats = JoinFigures.for_one_join(
            add_hash(label_counts), lookup, _LABEL_HASH_COLUMNS, "row_count"
        )
    return lookup_join(
        facts, lookup, _LABEL_HASH_COLUMNS, spread_by=facts.columns, figures=stats
    ).drop(*_LABEL_HASH_COLUMNS)


def partition_and_sort(
    df: DataFrame, dimension_key: str, months: MonthSizes | None = None
) -> DataFrame:
    """Repartition evenly by month and sort within partitions to enable data skipping on date and brand filters.

    If ``months`` provides the month sizes, large months are sorted without repartitioning.
    """
    return repartition_small_months(df, months).sortWithinPartitions(
        "month_start", "date_id", dimension_key
    )


def _prepare_ads_for_storage(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add campaign keys and sort ad rows for writing, shuffling most of the data only once.

    The shuffle is by month, or by campaign if the dimension is too large to broadcast. Ratios are recomputed
    afterwards, and are shuffled only for rows where they can't be derived from the metrics.
    """
    derivable = " AND ".join(f"{name} <=> {row_ratio(name)}" for name in ROW_RATIOS)
    pruned = ads.selectExpr(
        "*", f"if({derivable}, NULL, struct({', '.join(ROW_RATIOS)})) AS _own"
    ).drop(*ROW_RATIOS)
    months = (
        month_sizes(ads)
        if measure_size_in_memory(campaigns) > get_broadcast_threshold(ads.sparkSession)
        else None
    )
    sorted_ads = partition_and_sort(
        with_dimension_key(pruned, campaigns, CAMPAIGN_LABELS), "campaign_id", months
    )
    ratio_exprs = (
        f"if(_own IS NULL, {row_ratio(name)}, _own.{name}) AS {name}"
        for name in ROW_RATIOS
    )
    return sorted_ads.selectExpr("* EXCEPT (_own)", *ratio_exprs)


def fact_campaign_performance(
    ads: DataFrame, campaigns: DataFrame, for_storage: bool = False
) -> DataFrame:
    """Build the ad fact table: one row per ad row, with its date and campaign keys.

    ``for_storage`` also keeps the labels and ``month_start``, and sorts the rows for writing.
    """
    columns = ["date_id", "campaign_id", *AD_METRICS]
    if for_storage:
        facts = _prepare_ads_for_storage(ads, campaigns)
        columns = [*columns, *CAMPAIGN_LABELS, "month_start"]
    else:
        facts = lookup_join(ads, campaigns, CAMPAIGN_LABELS)
    return with_row_id(facts.selectExpr(*columns), "perf_id")


def fact_sales(
    sales: DataFrame, channels: DataFrame, for_storage: bool = False
) -> DataFrame:
    """Build the sales fact table: one row per sales row, with its date and channel keys.

    ``for_storage`` also keeps ``sales_channel`` and ``month_start``, and sorts the rows for writing.
    """
    facts = lookup_join(sales, channels, CHANNEL_LABELS)
    columns = ["date_id", "channel_id", *SALES_COLUMNS]
    if for_storage:
        facts = partition_and_sort(facts, "channel_id")
        columns = [*columns, "sales_channel", "month_start"]
    return with_row_id(facts.selectExpr(*columns), "sale_id")
