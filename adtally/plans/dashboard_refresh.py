"""Dashboard refresh pipeline: builds all ten datasets from one warehouse snapshot and one set of slicers."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adtally.dashboard import datasets
from adtally.dashboard.measures import STORE_SUMS
from adtally.functions.arithmetic import total, totals
from adtally.operators.filters import NO_SLICERS, Slicers
from adtally.operators.frames import union_all
from adtally.reports.views import AD_MEASURES
from adtally.session import run_concurrently
from adtally.sources.releases import begin_release
from adtally.sources.scratch import pin
from adtally.warehouse.catalog import Warehouse
from adtally.warehouse.star import CAMPAIGN_LABELS


def _aggregate_fact(
    fact_df: DataFrame,
    dimensions: Sequence[str],
    measures: Iterable[str],
    slicers: Slicers,
) -> tuple[DataFrame, DataFrame]:
    """Aggregate a fact table in one pass: by ``dimensions`` in the date range, and by day from the prior month on.

    Both results keep the slicer label columns. The region filter is skipped if ``dimensions`` includes region.
    """
    scan_slicers = (
        slicers.without("region") if "region" in dimensions else slicers
    ).with_month_before()
    filtered_df = scan_slicers.apply(fact_df).withColumn(
        "in_range", Slicers(slicers.date_from, slicers.date_to).condition(fact_df)
    )
    dimension_keys = [*dict.fromkeys([*dimensions, *slicers.labels]), "in_range"]
    day_keys = ["date_id", *slicers.labels]
    grouped = filtered_df.groupingSets(
        [dimension_keys, day_keys], *dimension_keys, "date_id"
    )
    totals_df = pin(
        grouped.agg(*map(expr, ["grouping(date_id) = 0 AS is_day", *totals(*measures)]))
    )
    daily_df = totals_df.filter("is_day").selectExpr(
        "*", "trunc(date_id, 'month') AS month_start"
    )
    return totals_df.filter("NOT is_day AND in_range"), daily_df


def publish_dashboard(
    warehouse: Warehouse, output_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Write each dataset to its own directory and publish them together to keep the dashboard pages consistent.

    Returns each dataset's page number, with the row count and total spend read back from the output.
    """
    spark = warehouse.ads.sparkSession
    calendar_df = warehouse.tables["dim_date"]
    (campaigns_df, daily_ads_df), (channels_df, daily_sales_df) = run_concurrently(
        spark,
        [
            lambda: _aggregate_fact(
                warehouse.ads, CAMPAIGN_LABELS, AD_MEASURES, slicers
            ),
            lambda: _aggregate_fact(
                warehouse.sales,
                ["sales_channel"],
                STORE_SUMS.values(),
                slicers.without("ad_brand"),
            ),
        ],
    )
    label_slicers = slicers.without("date_from", "date_to")
    dataset_specs = {
        "executive_kpis": (
            1,
            partial(
                datasets.executive_kpis,
                daily_ads_df,
                daily_sales_df,
                slicers,
                calendar_df,
            ),
        ),
        "daily_trend": (1, partial(datasets.daily_trend, daily_ads_df, slicers)),
        "top_campaigns_by_spend": (
            1,
            partial(datasets.top_campaigns_by_spend, campaigns_df, label_slicers),
        ),
        "status_breakdown": (
            2,
            partial(datasets.status_breakdown, campaigns_df, label_slicers),
        ),
        "brand_spend_mix": (
            2,
            partial(datasets.brand_spend_mix, campaigns_df, label_slicers),
        ),
        "region_matrix": (
            2,
            partial(datasets.region_matrix, campaigns_df, label_slicers),
        ),
        "channel_revenue": (
            2,
            partial(datasets.channel_revenue, channels_df, label_slicers),
        ),
        "campaign_funnel": (
            3,
            partial(datasets.campaign_funnel, campaigns_df, label_slicers),
        ),
        "campaign_scatter": (
            3,
            partial(datasets.campaign_scatter, campaigns_df, label_slicers),
        ),
        "audience_kpis": (
            3,
            partial(datasets.audience_kpis, campaigns_df, label_slicers),
        ),
    }
    release = begin_release(spark, output_dir)

    def write_dataset(name: str) -> DataFrame:
        page_no, builder = dataset_specs[name]
        written_df = release.write(name, builder())
        spend_expr = (
            total("total_spend")
            if "total_spend" in written_df.columns
            else "double(NULL)"
        )
        return written_df.selectExpr(
            f"'{name}' AS dataset",
            f"{page_no} AS page_no",
            "count(*) AS row_count",
            f"{spend_expr} AS spend_total",
        )

    summaries = run_concurrently(
        release.spark, [partial(write_dataset, name) for name in dataset_specs]
    )
    release.publish(slicers=vars(slicers))
    return union_all(summaries)
