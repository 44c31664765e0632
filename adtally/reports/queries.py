"""Entry points that run the views, analyst queries and audits directly on the exports in a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.filters import RowFilter, slice_rows
from adtally.reports import audits, rankings, views
from adtally.sources.csv_export import export_csv
from adtally.sources.feeds import FEEDS
from adtally.sources.releases import begin_release
from adtally.sources.scratch import create_scratch_folder
from adtally.warehouse.rows import (
    read_ads,
    read_ads_and_daily_sales,
    read_labels_by_day,
    read_flagged_ads,
    read_sales,
)
from adtally.warehouse.star import CAMPAIGN_LABELS

STANDING_SLICES = {
    "brand_period": RowFilter(
        brand="Quorvexa Living", date_from=date(2026, 1, 1), date_to=date(2026, 1, 31)
    ),
    "strong_india": RowFilter(region="India", above={"roas": 2}),
    "tof_february": RowFilter(name_contains="TOF", equals={"month": 2}),
}


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ad totals and ratios by brand and region, with store revenue joined to each ad row."""
    ads_df = read_ads(spark, data_dir, ["brand", "region"])
    return views.monthly_performance(ads_df, sales_by_brand_day(spark, data_dir))


def monthly_performance_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ad and store metrics by brand and region, counting each sale once."""
    ads_df = read_ads(spark, data_dir, ["brand", "campaign_name", "region"])
    sales_df = read_sales(spark, data_dir, ["brand", "region"])
    return views.monthly_performance_conformed(ads_df, sales_df)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals, ratios, first and last dates and outlier counts for each campaign."""
    columns = ["date_id", *CAMPAIGN_LABELS, *views.AD_MEASURES, "cpc_inr"]
    return views.campaign_performance(read_flagged_ads(spark, data_dir, columns))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ad totals and return on spend by brand and country."""
    return views.region_performance(read_ads(spark, data_dir, ["brand", "region"]))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly store revenue, returns, orders and average order value by brand, channel and country."""
    return views.channel_performance(
        read_sales(spark, data_dir, ["brand", "sales_channel", "region"])
    )


def sales_by_brand_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store totals and average order value per brand, including days without ads."""
    return views.sales_by_brand_day(read_sales(spark, data_dir, ["brand"]))


def daily_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized view of each ad row with its calendar fields and its brand's daily store metrics."""
    return views.daily_detail(*read_ads_and_daily_sales(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign count, ad metrics and joined revenue per brand, region and month."""
    ads_df = read_ads(spark, data_dir, ["brand", "campaign_name", "region"])
    return views.kpi_summary(ads_df, sales_by_brand_day(spark, data_dir))


def weekly_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly ad totals and ratios per brand, using the warehouse calendar."""
    return views.kpi_rollup(
        read_ads(spark, data_dir, ["brand"]), ["year", "week", "brand"]
    )


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time ad totals and ratios per country."""
    return views.kpi_rollup(read_ads(spark, data_dir, ["region"]), ["region"])


def ctr_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click-through rate per brand."""
    brand_kpis_df = views.kpi_rollup(read_ads(spark, data_dir, ["brand"]), ["brand"])
    return brand_kpis_df.selectExpr(
        "brand", "total_clicks", "total_impressions", "agg_ctr_pct"
    )


def slice_daily_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad rows that match the predefined analyst filters on dates, labels, thresholds and names."""
    return slice_rows(read_ads(spark, data_dir), STANDING_SLICES).selectExpr(
        "slice_name",
        "date_id",
        "brand",
        "campaign_name",
        "status AS campaign_status",
        "region",
        "spend_inr",
        "purchases",
        "conversion_value_inr",
        "roas",
    )


def export_campaign_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export campaign results as CSV files, and return the rows read back from them."""
    results_df = campaign_performance(spark, data_dir).selectExpr(
        *CAMPAIGN_LABELS,
        "first_seen_date",
        "total_spend_inr",
        "agg_cpc_inr",
        "agg_roas",
        "days_unusual_spend"
    )
    release = begin_release(spark, output_dir or create_scratch_folder(spark, "export"))
    exported_df = export_csv(results_df, release, "campaign_results")
    release.publish()
    return exported_df


def worst_cpc_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign with the highest cost per click in each month."""
    return rankings.worst_cpc_campaign(read_ads(spark, data_dir, ["campaign_name"]))


def most_purchases_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign with the most attributed purchases in each month."""
    return rankings.most_purchases_campaign(
        read_ads(spark, data_dir, ["campaign_name"])
    )


def best_roas_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand with the highest overall return on ad spend."""
    return rankings.best_roas_brand(read_ads(spark, data_dir, ["brand"]))


def top_campaigns_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five campaigns by attributed revenue."""
    return rankings.top_campaigns_by_value(read_ads(spark, data_dir, ["campaign_name"]))


def lowest_roi_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the lowest return on investment in each quarter, flagging the previous quarter."""
    return rankings.lowest_roi_region(read_ads(spark, data_dir, ["region"]))


def rank_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five brands, countries and campaigns by each ratio, for all time and last month."""
    return rankings.leaderboards(
        read_ads(spark, data_dir, ["brand", "campaign_name", "region"])
    )


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's highest-CPC campaign by country."""
    return rankings.worst_cpc_campaign_by_region(
        read_ads(spark, data_dir, ["campaign_name", "region"])
    )


def flagged_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns with an outlier flag in the month of the latest ad date."""
    columns = ["month_start", "campaign_name", "spend_inr", "cpc_inr"]
    return rankings.flagged_campaigns(read_flagged_ads(spark, data_dir, columns))


def spend_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly ad spend with store revenue, in total and by country."""
    return rankings.spend_vs_revenue(
        read_ads(spark, data_dir, ["region"]), read_sales(spark, data_dir, ["region"])
    )


def grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the fact tables' declared grain per feed and brand."""
    return audits.find_grain_conflicts(
        read_ads(spark, data_dir), read_sales(spark, data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile true store revenue with the monthly views, showing the double-counted and dropped amounts."""
    return audits.reconcile_revenue(
        read_ads(spark, data_dir, ["brand"]), read_sales(spark, data_dir, ["brand"])
    )


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a brand is missing from a feed."""
    return audits.find_feed_coverage_gaps(
        *(read_labels_by_day(spark, data_dir, feed, "brand") for feed in FEEDS)
    )
