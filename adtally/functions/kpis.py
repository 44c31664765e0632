"""Ad totals and rounded ratios for the reports. Ratios are always computed from sums, never by averaging ratios."""

from adtally.functions.arithmetic import growth, ratio, total

AD_TOTALS = {
    "total_spend_inr": "spend_inr",
    "total_impressions": "impressions",
    "total_clicks": "clicks",
    "total_purchases": "purchases",
    "total_conversion_value_inr": "conversion_value_inr",
}

# Null if the denominator is zero; ties round away from zero (HALF_UP).
AD_RATIOS = {
    "agg_ctr_pct": f"round({ratio('total_clicks', 'total_impressions', per=100)}, 4)",
    "agg_cpc_inr": f"round({ratio('total_spend_inr', 'total_clicks')}, 2)",
    "agg_cpm_inr": f"round({ratio('total_spend_inr', 'total_impressions', per=1000)}, 2)",
    "agg_roas": f"round({ratio('total_conversion_value_inr', 'total_spend_inr')}, 4)",
    "agg_roi_pct": f"round({growth('total_conversion_value_inr', 'total_spend_inr', per=100)}, 2)",
}


def ad_totals() -> list[str]:
    """Build aggregate expressions for the five ad totals."""
    return [f"{total(column)} AS {name}" for name, column in AD_TOTALS.items()]


def ad_ratios() -> list[str]:
    """Build select expressions for the five ratios derived from the ad totals."""
    return [f"{formula} AS {name}" for name, formula in AD_RATIOS.items()]


def average_order_value(sales: str, orders: str) -> str:
    return f"round({ratio(sales, orders)}, 2)"
