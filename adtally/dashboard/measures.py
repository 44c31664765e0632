"""Compute dashboard measures for any grouping and slicer selection.

Measures are unrounded, rates are fractions, and a ratio is 0 when its denominator is zero. Where a feed has
no rows, all its measures are null. Return on ad spend (ROAS) uses the conversion value attributed by the ad
platform, never store revenue, which includes organic sales.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, last_day

from adtally.functions.arithmetic import growth, ratio_or_zero, total, totals
from adtally.functions.calendar import CALENDAR_FIELDS, calendar_columns
from adtally.operators.filters import NO_SLICERS, Slicers
from adtally.operators.frames import (
    aggregate,
    explode_rows_sql,
    union_all,
    with_global_aggregate,
)
from adtally.sources.scratch import pin

AD_SUMS = {
    "total_spend": "spend_inr",
    "total_conversion_value": "conversion_value_inr",
    "total_conversions": "purchases",
    "total_impressions": "impressions",
    "total_clicks": "clicks",
}
STORE_SUMS = {
    "total_store_revenue": "total_sales_inr",
    "net_store_revenue": "net_revenue_inr",
    "total_orders": "total_orders",
}
RATIOS = {
    "ctr": ratio_or_zero("total_clicks", "total_impressions"),
    "cpc": ratio_or_zero("total_spend", "total_clicks"),
    "cpm": ratio_or_zero("total_spend", "total_impressions", per=1000),
    "roas": ratio_or_zero("total_conversion_value", "total_spend"),
    "roi": f"if(total_spend = 0, 0d, {growth('total_conversion_value', 'total_spend')})",
    "conversion_rate": ratio_or_zero("total_conversions", "total_clicks"),
}
BASE_MEASURES = (*AD_SUMS, *STORE_SUMS, *RATIOS)

# Evaluates to -1 if only the previous month has spend, and is undefined if the previous month has none.
MOM_SPEND_CHANGE = growth("coalesce(total_spend, 0d)", "previous_month_spend")


def measure_columns(measures: Sequence[str]) -> list[str]:
    """Return select expressions that compute base measures from already aggregated sums."""
    return [
        f"{RATIOS[name]} AS {name}" if name in RATIOS else name for name in measures
    ]


def select_measure_inputs(
    df: DataFrame, sums: dict[str, str], group_by: Sequence[str]
) -> DataFrame:
    """Select a feed's grouping columns and the columns to sum, aliasing the latter to their measure names."""
    missing_columns = [
        key for key in group_by if key not in df.columns and key not in CALENDAR_FIELDS
    ]
    if missing_columns:
        raise ValueError(
            f"{', '.join(sums)} can't be grouped by {', '.join(missing_columns)}"
        )
    key_exprs = (
        calendar_columns(key)[0] if key in CALENDAR_FIELDS else key for key in group_by
    )
    return df.selectExpr(
        *key_exprs, *(f"{column} AS {name}" for name, column in sums.items())
    )


def evaluate_measures(
    ads: DataFrame | None,
    sales: DataFrame | None,
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    slicers: Slicers = NO_SLICERS,
    *,
    cube: bool = False,
) -> DataFrame:
    """Compute base measures per group, or with ``cube`` for every subset of ``group_by``. An unused feed may be None.

    The feeds are unioned rather than joined, so each fact row is counted exactly once.
    """
    unknown_measures = [name for name in measures if name not in BASE_MEASURES]
    if unknown_measures or not measures:
        raise ValueError(
            f"choose measures from {', '.join(BASE_MEASURES)}; got {list(measures)}"
        )
    feed_inputs = []
    if any(name not in STORE_SUMS for name in measures):
        feed_inputs.append(select_measure_inputs(slicers.apply(ads), AD_SUMS, group_by))
    if any(name in STORE_SUMS for name in measures):
        feed_inputs.append(
            select_measure_inputs(slicers.apply(sales), STORE_SUMS, group_by)
        )
    facts = union_all(feed_inputs)
    sum_exprs = totals(*(column for column in facts.columns if column not in group_by))
    group_totals = aggregate(facts, group_by, *sum_exprs)
    if cube:
        group_totals = group_totals.cube(*group_by).agg(*map(expr, sum_exprs))
    return group_totals.selectExpr(*group_by, *measure_columns(measures))


def with_spend_share(
    group_totals: DataFrame,
    within: Sequence[str] = (),
    whole: str = "all_regions_spend",
) -> DataFrame:
    """Add the total spend per ``within`` partition as column ``whole``, and each group's ``spend_share`` of it."""
    if within:
        window = f"OVER (PARTITION BY {', '.join(within)})"
        with_total = group_totals.selectExpr(
            "*", f"{total('total_spend', over=window)} AS {whole}"
        )
    else:
        with_total = with_global_aggregate(
            pin(group_totals), whole, total("total_spend")
        )
    return with_total.selectExpr(
        "*", f"{ratio_or_zero('total_spend', whole)} AS spend_share"
    )


def spend_share(
    ads: DataFrame,
    group_by: Sequence[str] = (),
    slicers: Slicers = NO_SLICERS,
    measures: Sequence[str] = (),
) -> DataFrame:
    """Return each region's share of spend per ``group_by`` group. The denominator ignores only the region slicer."""
    regions = evaluate_measures(
        ads,
        None,
        ["total_spend", *measures],
        [*group_by, "region"],
        slicers.without("region"),
    )
    return Slicers(region=slicers.region).apply(with_spend_share(regions, group_by))


def mom_spend_change(
    ads: DataFrame,
    dates: DataFrame,
    group_by: Sequence[str] = (),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compare monthly spend with the previous calendar month, which is not always the previous row.

    Covers months present in the filtered ads or in ``dates`` (for example ``dim_date``). The date slicers select
    which whole months are returned; the month before the first is still read for the comparison.
    """
    monthly_spend = pin(
        aggregate(
            slicers.with_month_before().apply(ads),
            [*group_by, "month_start"],
            *totals("spend_inr"),
        )
    )
    calendar = (
        monthly_spend.select("month_start")
        .union(dates.selectExpr("trunc(date_id, 'month')"))
        .distinct()
    )
    if slicers.date_from:
        calendar = calendar.filter(last_day("month_start") >= slicers.date_from)
    if slicers.date_to:
        calendar = calendar.filter(col("month_start") <= slicers.date_to)
    current_and_next_month_expr = explode_rows_sql(
        ["month_start", "total_spend", "previous_month_spend"],
        [
            ["month_start", "spend_inr", "NULL"],
            ["add_months(month_start, 1)", "NULL", "spend_inr"],
        ],
    )
    with_previous_month = aggregate(
        monthly_spend.selectExpr(*group_by, current_and_next_month_expr),
        [*group_by, "month_start"],
        *totals("total_spend", "previous_month_spend"),
    )
    # Safe to broadcast: four-digit years limit the calendar to 120,000 months.
    return with_previous_month.join(
        broadcast(calendar), "month_start", "left_semi"
    ).selectExpr(
        *group_by,
        "month_start",
        "total_spend",
        "previous_month_spend",
        f"{MOM_SPEND_CHANGE} AS mom_spend_change",
    )
