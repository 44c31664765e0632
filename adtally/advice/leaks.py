"""Per-campaign and per-brand detection of spend anomalies that a single feed-wide threshold misses."""

from pyspark.sql import DataFrame

from adtally.cleaning.outliers import OUTLIER_Z_THRESHOLD
from adtally.functions.arithmetic import exceeds_threshold, deviation, totals, z_score
from adtally.functions.cells import UNKNOWN
from adtally.operators.frames import aggregate, union_all
from adtally.operators.joins import lookup_join
from adtally.sources.scratch import pin, stage


def campaign_trailing_anomalies(
    ads: DataFrame,
    window_days: int = 28,
    min_baseline_days: int = 7,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Return the days when a campaign's spend is an outlier relative to its previous ``window_days`` calendar days.

    Days without rows are skipped rather than treated as zero. Spend is aggregated by day first, so the window
    holds one row per day regardless of campaign size.
    """
    known_ads = ads.filter(f"brand <> '{UNKNOWN}' AND campaign_name <> '{UNKNOWN}'")
    daily_spend = aggregate(
        known_ads, ["brand", "campaign_name", "date_id"], *totals("spend_inr")
    )
    trailing_window = f"""OVER (
        PARTITION BY brand, campaign_name ORDER BY unix_date(date_id)
        RANGE BETWEEN {window_days} PRECEDING AND 1 PRECEDING
    )"""
    mean_expr = f"avg(spend_inr) {trailing_window}"
    return daily_spend.selectExpr(
        "*",
        f"int(count(*) {trailing_window}) AS baseline_days",
        f"{mean_expr} AS baseline_mean",
        f"{z_score('spend_inr', mean_expr, deviation('spend_inr', trailing_window))} AS spend_z",
    ).filter(
        f"baseline_days >= {min_baseline_days} AND {exceeds_threshold('spend_z', z_threshold)}"
    )


def repeated_outlier_clipping(
    ads: DataFrame, z_threshold: float = 3.0, most_passes: int = 10
) -> DataFrame:
    """Return each brand's per-row spend statistics after sigma clipping until convergence or ``most_passes``.

    A brand's retained values always form an interval, so values are staged once and never rewritten: each pass
    scans them against one row of bounds per brand. ``rounds`` counts the passes that removed rows.
    """
    spend_values = stage(ads.selectExpr("brand", "spend_inr"))
    stat_exprs = [
        "count(*) AS kept_rows",
        "avg(spend_inr) AS mean_spend",
        f"{deviation('spend_inr')} AS stddev_spend",
        "min(spend_inr) AS lowest",
        "max(spend_inr) AS highest",
    ]

    def is_outlier(column: str) -> str:
        return exceeds_threshold(
            z_score(column, "mean_spend", "stddev_spend"), z_threshold
        )

    has_outlier = f"{is_outlier('lowest')} OR {is_outlier('highest')}"
    is_inlier = (
        f"spend_inr BETWEEN lowest AND highest AND NOT {is_outlier('spend_inr')}"
    )
    brand_stats = pin(
        aggregate(
            spend_values, ["brand"], *stat_exprs, "count(*) AS all_rows", "0 AS rounds"
        )
    )
    converged = []
    for pass_no in range(1, most_passes + 1):
        unconverged = brand_stats.filter(has_outlier)
        if unconverged.isEmpty():
            break
        converged.append(brand_stats.filter(f"NOT ({has_outlier})"))
        inliers = lookup_join(spend_values, unconverged, ["brand"]).filter(is_inlier)
        brand_stats = pin(
            aggregate(
                inliers,
                ["brand"],
                *stat_exprs,
                "max(all_rows) AS all_rows",
                f"{pass_no} AS rounds",
            )
        )
    return union_all([*converged, brand_stats]).selectExpr(
        "brand",
        "rounds",
        "kept_rows",
        "all_rows - kept_rows AS removed_rows",
        "mean_spend",
        "stddev_spend",
        f"NOT ({has_outlier}) AS converged",
    )
