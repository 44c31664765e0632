"""Datasets for the visuals on the three dashboard pages. Campaigns are identified by ``campaign_name`` alone."""

from pyspark.sql import DataFrame

from adtally.dashboard.measures import (
    AD_SUMS,
    MOM_SPEND_CHANGE,
    RATIOS,
    STORE_SUMS,
    evaluate_measures,
    measure_columns,
    spend_share,
    select_measure_inputs,
    with_spend_share,
)
from adtally.functions.arithmetic import total, totals
from adtally.functions.calendar import (
    date_literal,
    shift_end_to_previous_month,
    shift_start_to_previous_month,
)
from adtally.operators.filters import NO_SLICERS, Slicers
from adtally.operators.frames import (
    aggregate,
    explode_rows_sql,
    union_all,
    with_global_aggregate,
)
from adtally.operators.ranking import top_rows
from adtally.sources.scratch import pin
from adtally.warehouse.star import observed_dates

REGION_MEASURES = ("total_conversions", "cpc", "ctr", "roas")
CHANNEL_MEASURES = ("total_store_revenue", "net_store_revenue")


def executive_kpis(
    ads: DataFrame,
    sales: DataFrame,
    slicers: Slicers = NO_SLICERS,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return the five headline KPIs. ``mom_spend_change`` compares against the same date range a month earlier.

    An open-ended range ends on the latest date in either feed, ignoring label filters. Pass a precomputed
    ``calendar`` to avoid scanning the feeds for that date.
    """
    extended_slicers = slicers.with_month_before()
    sum_columns = ["total_spend", "total_conversion_value", "total_store_revenue"]
    feed_inputs = [
        select_measure_inputs(extended_slicers.apply(ads), AD_SUMS, ["date_id"]),
        select_measure_inputs(extended_slicers.apply(sales), STORE_SUMS, ["date_id"]),
    ]
    daily_totals = pin(
        aggregate(union_all(feed_inputs), ["date_id"], *totals(*sum_columns))
    )
    if slicers.date_to or not slicers.labels:
        calendar = daily_totals
    elif calendar is None:
        calendar = observed_dates(ads, sales)
    start = date_literal(slicers.date_from) if slicers.date_from else "min(date_id)"
    end = date_literal(slicers.date_to) if slicers.date_to else "max(date_id)"
    in_range = "date_id BETWEEN span.first AND span.last"
    in_previous_range = f"""span.first <= span.last
        AND date_id BETWEEN {shift_start_to_previous_month("span.first")} AND {shift_end_to_previous_month("span.last")}"""
    period_totals = with_global_aggregate(
        daily_totals, "span", f"struct({start} AS first, {end} AS last)", calendar
    ).selectExpr(
        *(f"{total(name, where=in_range)} AS {name}" for name in sum_columns),
        f"{total('total_spend', where=in_previous_range)} AS previous_month_spend",
    )
    kpi_exprs = measure_columns(["total_spend", "total_store_revenue", "roi", "roas"])
    return period_totals.selectExpr(
        *kpi_exprs, f"{MOM_SPEND_CHANGE} AS mom_spend_change"
    )


def daily_trend(ads: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return spend and conversions for each day that has ad rows."""
    return evaluate_measures(
        ads, None, ["total_spend", "total_conversions"], ["date_id"], slicers
    )


def top_campaigns_by_spend(
    ads: DataFrame, slicers: Slicers = NO_SLICERS, limit: int = 5
) -> DataFrame:
    """Return the top campaigns by spend, with their conversions and ROAS."""
    campaigns = evaluate_measures(
        ads,
        None,
        ["total_spend", "total_conversions", "roas"],
        ["campaign_name"],
        slicers,
    )
    return top_rows(campaigns, ["total_spend DESC", "campaign_name"], limit)


def status_breakdown(ads: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return spend and attributed revenue, grouped by the status recorded on each row."""
    return evaluate_measures(
        ads, None, ["total_spend", "total_conversion_value"], ["status"], slicers
    )


def brand_spend_mix(ads: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return each brand's spend and its share of the filtered total."""
    brands = with_spend_share(
        evaluate_measures(ads, None, ["total_spend"], ["brand"], slicers),
        whole="all_spend",
    )
    return brands.selectExpr("brand", "total_spend", "spend_share AS share_of_total")


def region_matrix(ads: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return spend, spend share, conversions and efficiency ratios for each country."""
    regions = spend_share(ads, slicers=slicers, measures=REGION_MEASURES)
    return regions.selectExpr("region", "total_spend", "spend_share", *REGION_MEASURES)


def channel_revenue(sales: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return gross and net store revenue for each sales channel."""
    return evaluate_measures(None, sales, CHANNEL_MEASURES, ["sales_channel"], slicers)


def campaign_funnel(
    ads: DataFrame, slicers: Slicers = NO_SLICERS, limit: int = 10
) -> DataFrame:
    """Return the top campaigns by conversions, with their click-through and conversion rates."""
    measures = ["total_conversions", "ctr", "conversion_rate"]
    campaigns = evaluate_measures(ads, None, measures, ["campaign_name"], slicers)
    return top_rows(campaigns, ["total_conversions DESC", "campaign_name"], limit)


def campaign_scatter(ads: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return spend, conversions and ROI for each campaign."""
    return evaluate_measures(
        ads,
        None,
        ["total_spend", "total_conversions", "roi"],
        ["campaign_name"],
        slicers,
    )


def audience_kpis(ads: DataFrame, slicers: Slicers = NO_SLICERS) -> DataFrame:
    """Return the audience page KPIs: conversion rate, CPM and click-through rate."""
    return evaluate_measures(
        ads, None, ["conversion_rate", "cpm", "ctr"], slicers=slicers
    )


def brand_drillthrough(
    ads: DataFrame, sales: DataFrame, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Union the four breakdown page datasets for every brand. Columns that don't apply to a dataset are null."""
    group_keys = ["brand", "dataset", "member"]
    unpivot_expr = explode_rows_sql(
        ["dataset", "member"],
        ([f"'{label}'", label] for label in ("status", "brand", "region")),
    )
    ad_totals = evaluate_measures(
        ads.selectExpr("*", unpivot_expr), None, list(AD_SUMS), group_keys, slicers
    )
    ad_breakdowns = with_spend_share(
        ad_totals, ["brand", "dataset"], whole="brand_spend"
    ).selectExpr(
        *group_keys,
        "total_spend",
        "if(dataset = 'status', total_conversion_value, NULL) AS total_conversion_value",
        "if(dataset = 'status', NULL, spend_share) AS spend_share",
        *(
            f"if(dataset = 'region', {RATIOS.get(name, name)}, NULL) AS {name}"
            for name in REGION_MEASURES
        ),
    )
    channel_sales = sales.selectExpr(
        "*", "'channel' AS dataset", "sales_channel AS member"
    )
    return union_all(
        [
            ad_breakdowns,
            evaluate_measures(
                None, channel_sales, CHANNEL_MEASURES, group_keys, slicers
            ),
        ]
    )
