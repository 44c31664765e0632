"""Data quality profiles for each feed. All counters are computed in one pass; Spark prunes the unused ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from adtally.cleaning.rows import parse_distinct_rows
from adtally.functions import cells
from adtally.functions.cells import UNKNOWN, is_missing
from adtally.operators.frames import explode_rows_sql, union_all
from adtally.sources.feeds import ADS, Feed, FieldKind

type Counters = Mapping[Feed, DataFrame]


def parse_for_profiling(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse and deduplicate rows, adding each row's occurrence count and a missing flag per numeric column."""
    missing_flags = (
        f"max({is_missing(n.raw)}) AS {n.clean}_is_missing"
        for n in feed.of_kind(FieldKind.NUMBER)
    )
    return parse_distinct_rows(raw, feed, "count(*) AS copies", *missing_flags)


def filter_invalid_number_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return raw rows with a missing, unparseable or negative number. Safe to apply before deduplication."""
    return raw.filter(
        " OR ".join(
            cells.needs_repair(cells.number(n.raw))
            for n in feed.of_kind(FieldKind.NUMBER)
        )
    )


def count_defects(parsed: DataFrame, feed: Feed, *extra_aggregates: str) -> DataFrame:
    """Aggregate ``parse_for_profiling`` output into one row. Per-column counts exclude rows without a valid date."""
    conditions = {f"{label}_unknown": f"{label} = '{UNKNOWN}'" for label in feed.labels}
    for column in feed.numbers:
        conditions[f"{column}_missing"] = f"{column}_is_missing"
        conditions[f"{column}_unparseable"] = (
            f"{column} IS NULL AND NOT {column}_is_missing"
        )
        conditions[f"{column}_negative"] = f"{column} < 0"
    return parsed.selectExpr(
        f"'{feed.name}' AS feed",
        "coalesce(sum(copies), 0) AS raw_rows",
        "count(*) AS distinct_rows",
        "count(date) AS clean_rows",
        "min(date) AS first_date",
        "max(date) AS last_date",
        *(
            f"count(date) FILTER (WHERE {condition}) AS {name}"
            for name, condition in conditions.items()
        ),
        *extra_aggregates,
    )


def duplicate_profile(counters: Counters) -> DataFrame:
    """Return the raw, duplicate and distinct row counts for each feed."""
    return union_all(
        counts.selectExpr(
            "feed",
            "raw_rows",
            "raw_rows - distinct_rows AS duplicate_rows",
            "round(try_divide(100 * (raw_rows - distinct_rows), raw_rows), 1) AS duplicate_pct",
            "distinct_rows AS rows_left",
        )
        for counts in counters.values()
    )


def date_profile(counters: Counters) -> DataFrame:
    """Return each feed's date range and its count of distinct rows without a valid date."""
    return union_all(
        counts.selectExpr(
            "feed",
            "distinct_rows",
            "distinct_rows - clean_rows AS invalid_dates",
            "first_date",
            "last_date",
        )
        for counts in counters.values()
    )


def numeric_profile(counters: Counters) -> DataFrame:
    """Return the counts of missing, unparseable and negative values for each numeric column."""
    columns = ["column_name", "missing_cells", "unparseable_cells", "negative_cells"]
    return union_all(
        counts.selectExpr(
            "feed",
            explode_rows_sql(
                columns,
                (
                    [f"'{n}'", f"{n}_missing", f"{n}_unparseable", f"{n}_negative"]
                    for n in feed.numbers
                ),
            ),
        )
        for feed, counts in counters.items()
    )


def unknown_profile(counters: Counters) -> DataFrame:
    """Return the count of clean rows with an Unknown value for each label column."""
    columns = ["column_name", "row_count", "unknown_rows"]
    return union_all(
        counts.selectExpr(
            "feed",
            explode_rows_sql(
                columns,
                (
                    [f"'{label}'", "clean_rows", f"{label}_unknown"]
                    for label in feed.labels
                ),
            ),
        )
        for feed, counts in counters.items()
    )


def quality_report(counters: Counters, campaigns_clean: DataFrame) -> DataFrame:
    """Report how many rows or values were dropped, repaired or flagged, with one row per feed and metric."""

    def unpivot_metrics(
        counts: DataFrame, feed: Feed, metrics: Mapping[str, str]
    ) -> DataFrame:
        rows = (
            [f"'{feed.name}'", f"'{metric}'", value]
            for metric, value in metrics.items()
        )
        return counts.selectExpr(
            explode_rows_sql(["feed", "metric", "metric_value"], rows)
        )

    feed_reports = []
    for feed, counts in counters.items():
        metrics = {
            "raw_rows": "raw_rows",
            "duplicates_removed": "raw_rows - distinct_rows",
            "invalid_dates": "distinct_rows - clean_rows",
            "clean_rows": "clean_rows",
            "negative_cells": " + ".join(
                f"{column}_negative" for column in feed.numbers
            ),
        }
        if "campaign_name" in feed.labels:
            metrics["unknown_campaign_names"] = "campaign_name_unknown"
        feed_reports.append(unpivot_metrics(counts, feed, metrics))
    flag_counts = campaigns_clean.selectExpr(
        "count_if(metric_recalc_flag = 1) AS repaired_rows",
        "count_if(is_unusual_spend = 1) AS unusual_spend_rows",
        "count_if(is_unusual_cpc = 1) AS unusual_cpc_rows",
    )
    return union_all(
        [
            *feed_reports,
            unpivot_metrics(
                flag_counts, ADS, {metric: metric for metric in flag_counts.columns}
            ),
        ]
    )
