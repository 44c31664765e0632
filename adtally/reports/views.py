"""Reporting views over the ad and sales rows defined in ``adtally.warehouse.rows``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adtally.cleaning.outliers import OUTLIER_FLAGS
from adtally.cleaning.rows import AD_METRICS
from adtally.functions.arithmetic import total, totals
from adtally.functions.calendar import CALENDAR_FIELDS, calendar_columns
from adtally.functions.kpis import (
    AD_RATIOS,
    AD_TOTALS,
    ad_ratios,
    ad_totals,
    average_order_value,
)
from adtally.operators.frames import aggregate, union_all
from adtally.operators.joins import JoinFigures, lookup_join

AD_MEASURES = tuple(AD_TOTALS.values())
STORE_TOTALS = {
    "store_revenue_inr": "total_sales_inr",
    "store_returns_inr": "returns_inr",
    "store_net_revenue_inr": "net_revenue_inr",
    "store_total_orders": "total_orders",
}
BRAND_DAY_KEYS = ("date_id", "brand")
MARKET_MONTH_KEYS = ("month_start", "brand", "region")


def _month_fields(*names: str) -> list[str]:
    return calendar_columns(*names, day="month_start")


def kpi_rollup(ads: DataFrame, group_by: Sequence[str], *extra_aggs: str) -> DataFrame:
    """Compute the five ad totals and five ratios, grouped by any label columns and calendar fields."""
    keys = [
        (
            calendar_columns(key)[0]
            if key in CALENDAR_FIELDS and key not in ads.columns
            else key
        )
        for key in group_by
    ]
    return aggregate(ads, keys, *ad_totals(), *extra_aggs).selectExpr("*", *ad_ratios())


def campaign_performance(ads: DataFrame) -> DataFrame:
    """Compute lifetime metrics per campaign. ``days_unusual_*`` count rows, so a day can be counted more than once."""
    dimensions = ["brand", "campaign_name", "status", "region"]
    return kpi_rollup(
        ads,
        dimensions,
        "min(date_id) AS first_seen_date",
        "max(date_id) AS last_seen_date",
        "sum(is_unusual_spend) AS days_unusual_spend",
        "sum(is_unusual_cpc) AS days_unusual_cpc",
    ).selectExpr(
        *dimensions,
        "first_seen_date",
        "last_seen_date",
        *AD_TOTALS,
        *AD_RATIOS,
        "days_unusual_spend",
        "days_unusual_cpc",
    )


def region_performance(ads: DataFrame) -> DataFrame:
    """Compute monthly ad totals, ROAS and ROI by brand and country."""
    return kpi_rollup(ads, MARKET_MONTH_KEYS).selectExpr(
        *_month_fields("year", "month", "month_name"),
        "brand",
        "region",
        *AD_TOTALS,
        "agg_roas",
        "agg_roi_pct",
    )


def _store_rollup(sales: DataFrame, group_by: Sequence[str]) -> DataFrame:
    totals_df = aggregate(sales, group_by, *totals(*STORE_TOTALS.values()))
    return totals_df.selectExpr(
        "*",
        f"{average_order_value('total_sales_inr', 'total_orders')} AS avg_order_value_inr",
    )


def channel_performance(sales: DataFrame) -> DataFrame:
    """Compute monthly store metrics by brand, sales channel and country."""
    dimensions = ["brand", "sales_channel", "region"]
    return _store_rollup(sales, ["month_start", *dimensions]).selectExpr(
        *_month_fields("year", "month", "month_name"),
        *dimensions,
        "total_sales_inr",
        "returns_inr AS total_returns_inr",
        "net_revenue_inr AS total_net_revenue_inr",
        "total_orders",
        "avg_order_value_inr",
    )


def sales_by_brand_day(sales: DataFrame) -> DataFrame:
    """Compute daily store totals per brand across channels and regions. Other views take this as ``daily_sales``."""
    return _store_rollup(sales, BRAND_DAY_KEYS)


def daily_detail(
    ads: DataFrame, daily_sales: DataFrame, figures: JoinFigures | None = None
) -> DataFrame:
    """Enrich each ad row with calendar fields and its brand's store metrics for that day.

    The store columns repeat on every ad row for the same brand and day, so they must not be summed.
    ``daily_sales`` should be stored or checkpointed. Its join statistics are computed unless ``figures`` is given.
    """
    id_columns = ["perf_id"] if "perf_id" in ads.columns else []
    return lookup_join(
        ads, daily_sales, BRAND_DAY_KEYS, "left", id_columns, figures, unique=True
    ).selectExpr(
        "date_id",
        *calendar_columns(*CALENDAR_FIELDS),
        "brand",
        "campaign_name",
        "status AS campaign_status",
        "region",
        *AD_METRICS,
        "total_sales_inr AS store_sales_inr",
        "returns_inr AS store_returns_inr",
        "net_revenue_inr AS store_net_revenue_inr",
        "total_orders AS store_orders",
        "avg_order_value_inr AS store_avg_order_value_inr",
    )


def ads_and_sales(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Union both feeds so that sums count each row once. Columns missing from a ``feed`` are null."""
    shared_columns = ["date_id", "month_start", "brand", "region"]
    ad_columns = [
        "campaign_name",
        "status AS campaign_status",
        *AD_MEASURES,
        *OUTLIER_FLAGS,
    ]
    return union_all(
        [
            ads.selectExpr("'ads' AS feed", *shared_columns, *ad_columns),
            sales.selectExpr(
                "'store' AS feed",
                *shared_columns,
                "sales_channel",
                *STORE_TOTALS.values(),
            ),
        ]
    )


def _roll_up_months_with_sales(
    daily_ads: DataFrame, daily_sales: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Roll daily totals up to months, weighting each brand's daily sales by that day's ``ad_rows``.

    This matches the result of joining individual ad rows, but needs only one row per region for each join key.
    """
    store_aggs = (
        f"coalesce({total(column, times='ad_rows')}, 0d) AS {name}"
        for name, column in STORE_TOTALS.items()
    )
    joined_df = daily_ads.join(daily_sales, list(BRAND_DAY_KEYS), "left")
    return aggregate(
        joined_df, MARKET_MONTH_KEYS, *ad_totals(), *store_aggs, *extra_aggs
    )


def monthly_performance(ads: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Compute monthly ad metrics by brand and region, with store metrics joined per ad row.

    Each ad row contributes its brand's full store totals for its date, so the store columns overstate revenue
    and omit days without ads. Use ``monthly_performance_conformed`` to count each sale once.
    """
    daily_ads = aggregate(
        ads,
        [*MARKET_MONTH_KEYS, "date_id"],
        *totals(*AD_MEASURES),
        "count(*) AS ad_rows",
    )
    return _roll_up_months_with_sales(daily_ads, daily_sales).selectExpr(
        *_month_fields("year", "quarter", "month", "month_name"),
        "brand",
        "region",
        "total_spend_inr",
        "total_impressions",
        "total_clicks",
        "total_purchases AS total_ad_purchases",
        "total_conversion_value_inr",
        "store_revenue_inr AS total_store_revenue_inr",
        "store_returns_inr AS total_returns_inr",
        "store_net_revenue_inr AS total_net_revenue_inr",
        "store_total_orders AS total_store_orders",
        *ad_ratios(),
    )


def kpi_summary(ads: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Compute the campaign count, ad metrics and joined store metrics per brand, region and month.

    ``active_campaigns`` counts distinct campaign names regardless of status. Store revenue is overcounted as in
    ``monthly_performance``. Grouping sets aggregate the ad rows by day and by campaign in a single pass.
    """
    day_keys = [*MARKET_MONTH_KEYS, "date_id"]
    campaign_keys = [*MARKET_MONTH_KEYS, "campaign_name"]
    grouped_df = ads.groupingSets(
        [day_keys, campaign_keys], *day_keys, "campaign_name"
    ).agg(*map(expr, [*totals(*AD_MEASURES), "count(*) AS ad_rows"]))
    daily_ads = aggregate(
        grouped_df,
        day_keys,
        *(
            f"{total(column, where='date_id IS NOT NULL')} AS {column}"
            for column in AD_MEASURES
        ),
        "sum(ad_rows) AS ad_rows",
        "count(campaign_name) AS names",
    )
    return _roll_up_months_with_sales(
        daily_ads, daily_sales, "sum(names) AS active_campaigns"
    ).selectExpr(
        "brand",
        "region",
        *_month_fields("year", "quarter", "month", "month_name"),
        "active_campaigns",
        *AD_TOTALS,
        *ad_ratios(),
        *STORE_TOTALS,
    )


def monthly_performance_conformed(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute monthly ad and store metrics by brand and region.

    Each sale is counted once, so the totals reconcile with the fact tables.
    """
    combined_df = union_all(
        [
            ads.selectExpr(*MARKET_MONTH_KEYS, "campaign_name", *AD_MEASURES),
            sales.selectExpr(*MARKET_MONTH_KEYS, *STORE_TOTALS.values()),
        ]
    )
    measures = AD_TOTALS | STORE_TOTALS
    monthly_df = aggregate(
        aggregate(
            combined_df,
            [*MARKET_MONTH_KEYS, "campaign_name"],
            *totals(*measures.values()),
        ),
        MARKET_MONTH_KEYS,
        "count(campaign_name) AS active_campaigns",
        *(
            f"coalesce({total(column)}, 0d) AS {name}"
            for name, column in measures.items()
        ),
    )
    return monthly_df.selectExpr(
        *_month_fields("year", "month"),
        "brand",
        "region",
        "active_campaigns",
        *measures,
        *ad_ratios(),
    )
