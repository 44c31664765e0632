"""Repartitioning helpers for writing tables partitioned by ``month_start``."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

type MonthSizes = Mapping[date, int]

LEAST_ROWS_OF_LARGE_MONTH = 20_000
MAX_LARGE_MONTHS = 32


def month_sizes(df: DataFrame) -> MonthSizes:
    """Collect the row count per month. Four-digit years limit the result to 120,000 entries."""
    return dict(df.groupBy("month_start").count().collect())


def repartition_small_months(
    df: DataFrame, row_counts: MonthSizes | None = None
) -> DataFrame:
    """Rebalance by month, skipping months whose approximate ``row_counts`` are enough to fill a file per task."""
    row_counts = row_counts or {}
    threshold = max(
        LEAST_ROWS_OF_LARGE_MONTH, sum(row_counts.values()) / MAX_LARGE_MONTHS
    )
    large_months = [
        month for month, row_count in row_counts.items() if row_count >= threshold
    ]
    if not large_months:
        return df.hint("rebalance", "month_start")
    if len(large_months) == len(row_counts):
        return df
    # Use simple predicates so each branch of the union can skip the other's rows using Parquet statistics.
    is_large_month = col("month_start").isin(large_months)
    return df.filter(is_large_month).union(
        df.filter(~is_large_month | isnull("month_start")).hint(
            "rebalance", "month_start"
        )
    )
