"""Per-brand least-squares regressions, computed as aggregates so that all brands are fitted in one pass."""

from pyspark.sql import DataFrame

from adtally.functions.arithmetic import deviation, totals
from adtally.operators.frames import aggregate, union_all, with_global_aggregate
from adtally.sources.scratch import pin


def fit_spend_response_curves(ads: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Fit ``ln(value) = intercept + elasticity * ln(spend)`` to each brand's weekly totals, excluding repaired rows.

    An elasticity below 1 means diminishing returns. ``marginal_roas`` is the return on one additional rupee at the
    brand's mean weekly spend.
    """
    weekly_totals = aggregate(
        ads.filter("metric_recalc_flag = 0"),
        ["brand", "trunc(date_id, 'week') AS week_start"],
        *totals("spend_inr", "conversion_value_inr"),
    ).filter("spend_inr > 0 AND conversion_value_inr > 0")
    curves = aggregate(
        weekly_totals,
        ["brand"],
        "int(count(*)) AS weeks",
        "regr_intercept(ln(conversion_value_inr), ln(spend_inr)) AS intercept",
        "regr_slope(ln(conversion_value_inr), ln(spend_inr)) AS elasticity",
        "avg(spend_inr) AS mean_weekly_spend",
        "min(spend_inr) < max(spend_inr) AS spend_varies",
    ).filter(f"weeks >= {min_weeks} AND spend_varies")
    return curves.selectExpr(
        "* EXCEPT (spend_varies)",
        "elasticity * exp(intercept + (elasticity - 1) * ln(mean_weekly_spend)) AS marginal_roas",
    )


def fit_organic_revenue_baseline(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Regress each brand's daily gross sales on its daily ad spend, over all dates present in either feed.

    The intercept is the organic revenue at zero ad spend. Days on which a brand has no row count as zero for both
    variables; the brand's moments are adjusted for them instead of materializing zero-filled rows.
    """
    keys = ["brand", "date_id"]
    combined = union_all(
        [ads.selectExpr(*keys, "spend_inr"), sales.selectExpr(*keys, "total_sales_inr")]
    )
    daily = pin(aggregate(combined, keys, *totals("spend_inr", "total_sales_inr")))
    active_stats = aggregate(
        daily.selectExpr(
            "*", "coalesce(spend_inr, 0d) AS x", "coalesce(total_sales_inr, 0d) AS y"
        ),
        ["brand"],
        "count(spend_inr) > 0 AND count(total_sales_inr) > 0 AS in_both_feeds",
        "count(*) AS active_days",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        f"pow({deviation('x')}, 2) AS active_xx",
        f"pow({deviation('y')}, 2) AS active_yy",
        "if(min(y) = max(y), 0d, covar_pop(x, y)) AS active_xy",
    )
    # xx, yy and xy are the (co)variances over all days, divided by active_share, which cancels out below.
    moments = (
        with_global_aggregate(
            active_stats.filter("in_both_feeds"),
            "observed_days",
            "int(count(DISTINCT date_id))",
            daily,
        )
        .selectExpr("*", "active_days / observed_days AS active_share")
        .selectExpr(
            "*",
            "active_xx + (1 - active_share) * mean_x * mean_x AS xx",
            "active_yy + (1 - active_share) * mean_y * mean_y AS yy",
            "active_xy + (1 - active_share) * mean_x * mean_y AS xy",
        )
    )
    return moments.filter("xx > 0").selectExpr(
        "brand",
        "observed_days",
        "active_share * (mean_y - xy / xx * mean_x) AS organic_daily_inr",
        "xy / xx AS revenue_per_rupee",
        "try_divide(xy * xy, xx * yy) AS r_squared",
    )
