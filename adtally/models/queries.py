"""Queries that compute estimates and fit models directly from a directory of exports."""

from pyspark.sql import DataFrame, SparkSession

from adtally.models import forecast, purchases, regressions, segments, sketches
from adtally.sources.feeds import FEEDS
from adtally.warehouse.rows import read_ads, read_sales, read_with_duplicates


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct campaigns and orders per month and country, including totals."""
    return sketches.approx_distinct_counts(
        *(read_with_duplicates(spark, data_dir, feed) for feed in FEEDS)
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of spend and cost per click by country and month, as benchmarks robust to outliers."""
    return sketches.approx_cost_quantiles(read_ads(spark, data_dir, ["region"]))


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's spend elasticity and marginal return on ad spend."""
    return regressions.fit_spend_response_curves(read_ads(spark, data_dir, ["brand"]))


def organic_revenue_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's organic daily store revenue and the revenue associated with ad spend."""
    ads = read_ads(spark, data_dir, ["brand"])
    sales = read_sales(spark, data_dir, ["brand"])
    return regressions.fit_organic_revenue_baseline(ads, sales)


def forecast_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each brand's daily store revenue forecast against actual sales for the last two weeks."""
    return forecast.backtest_store_revenue(read_sales(spark, data_dir, ["brand"]))


def store_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each brand's daily store revenue for the two weeks after the latest date."""
    return forecast.store_revenue_outlook(read_sales(spark, data_dir, ["brand"]))


def predict_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's predicted and actual purchases for the last 28 days."""
    return purchases.predict_purchases(read_ads(spark, data_dir))


def underperforming_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each campaign's shortfall over the last 28 days against the purchases predicted from its clicks."""
    return purchases.find_underperforming_campaigns(read_ads(spark, data_dir))


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into five segments by click-through rate, cost per click and return on ad spend."""
    return segments.segment_campaigns(
        read_ads(spark, data_dir, ["brand", "campaign_name"])
    )
