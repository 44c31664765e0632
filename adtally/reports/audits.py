"""Data quality audits that explain why a reported metric can be misleading."""

from pyspark.sql import DataFrame

from adtally.functions.arithmetic import total, totals
from adtally.operators.frames import aggregate, union_all

DECLARED_GRAIN = {
    "ads": ("date_id", "brand", "campaign_name", "status", "region"),
    "store": ("date_id", "order_id", "brand", "sales_channel", "region"),
}


def find_grain_conflicts(ads_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Count duplicate grain keys per feed and brand. The declared grain is not enforced on load."""
    key_counts_df = union_all(
        aggregate(df, DECLARED_GRAIN[feed], f"'{feed}' AS feed", "count(*) AS key_rows")
        for feed, df in (("ads", ads_df), ("store", sales_df))
    )
    return aggregate(
        key_counts_df,
        ["feed", "brand"],
        "sum(key_rows) AS row_count",
        "count(*) AS grain_keys",
        "count_if(key_rows > 1) AS conflicting_keys",
        "max(key_rows) AS largest_group",
    )


def reconcile_revenue(ads_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Reconcile revenue per brand and month: reported = true + repeated by join fan-out - lost on days without ads."""
    group_keys = ["brand", "month_start", "date_id"]
    combined_df = union_all(
        [
            ads_df.selectExpr(*group_keys, "true AS is_ad"),
            sales_df.selectExpr(*group_keys, "total_sales_inr"),
        ]
    )
    daily_df = aggregate(
        combined_df, group_keys, "count(is_ad) AS ad_rows", *totals("total_sales_inr")
    )
    return aggregate(
        daily_df.filter("total_sales_inr IS NOT NULL"),
        ["brand", "month_start"],
        f"{total('total_sales_inr')} AS true_revenue_inr",
        f"{total('total_sales_inr', times='ad_rows')} AS reported_revenue_inr",
        f"{total('total_sales_inr', times='greatest(ad_rows - 1, 0)')} AS repeated_inr",
        f"{total('total_sales_inr', times='int(ad_rows = 0)')} AS lost_inr",
    )


def find_feed_coverage_gaps(ads_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return the missing date ranges between each brand's first and last date in each feed."""
    dates_df = union_all(
        df.selectExpr(f"'{feed}' AS feed", "brand", "date_id")
        for feed, df in (("ads", ads_df), ("store", sales_df))
    ).distinct()
    return (
        dates_df.selectExpr(
            "*",
            "lead(date_id) OVER (PARTITION BY feed, brand ORDER BY date_id) AS next_date",
        )
        .selectExpr(
            "feed",
            "brand",
            "date_add(date_id, 1) AS gap_start",
            "date_sub(next_date, 1) AS gap_end",
            "datediff(next_date, date_id) - 1 AS gap_days",
        )
        .filter("gap_days > 0")
    )
