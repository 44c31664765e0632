"""Budget allocation, alert and summary queries that run directly on the exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from adtally.advice import alerts, budget, leaks, narratives
from adtally.reports.views import sales_by_brand_day
from adtally.sources.feeds import ADS, read_input
from adtally.warehouse.rows import (
    read_ads,
    read_flagged_ads,
    read_labels,
    read_sales,
    read_outlier_ads,
)

DIGEST_ALERT_LIMIT = 20


def historical_roas(
    spark: SparkSession, data_dir: str, region: str | None = None
) -> DataFrame:
    """Return spend, ROAS and joined store revenue per brand and region, ranked by descending ROAS."""
    ads = read_ads(spark, data_dir, ["brand", "region"])
    sales = read_sales(spark, data_dir, ["brand"])
    return budget.historical_roas(ads, sales_by_brand_day(sales), region)


def allocate_budget(
    spark: SparkSession,
    data_dir: str,
    budget_inr: int = budget.DEFAULT_BUDGET,
    region: str | None = None,
) -> DataFrame:
    """Allocate a monthly budget across brands and regions by ROAS, exact to the rupee."""
    return budget.allocate_budget(
        read_ads(spark, data_dir, ["brand", "region"]), budget_inr, region
    )


def allocate_budget_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged budget request and allocate it by ROAS."""
    ads = read_ads(spark, data_dir, ["brand", "region"])
    return budget.allocate_budget_requests(
        ads, read_input(spark, data_dir, "budget_requests")
    )


def allocate_budget_capped(
    spark: SparkSession, data_dir: str, budget_inr: int = budget.DEFAULT_BUDGET
) -> DataFrame:
    """Allocate a budget by ROAS, capping small advertisers and redistributing the excess."""
    return budget.allocate_budget_capped(
        read_ads(spark, data_dir, ["brand", "region"]), budget_inr
    )


def anomaly_alerts(
    spark: SparkSession, data_dir: str, kind: str = "either", brand: str | None = None
) -> DataFrame:
    """Return the 100 highest-spend ad rows flagged for unusual spend or cost per click, each with a severity."""
    ads, _ = read_outlier_ads(spark, data_dir)
    return alerts.anomaly_alerts(ads, kind, brand)


def anomaly_alerts_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top alerts by spend for each brand and flag kind."""
    ads, _ = read_outlier_ads(spark, data_dir)
    return alerts.anomaly_alerts_by_brand(ads)


def anomaly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands and regions by alert count among the 20 highest-spend alerts."""
    ads, _ = read_outlier_ads(spark, data_dir)
    return alerts.anomaly_digest(alerts.anomaly_alerts(ads, limit=DIGEST_ALERT_LIMIT))


def summarize_alerts(
    spark: SparkSession, data_dir: str, kind: str = "either", brand: str | None = None
) -> DataFrame:
    """Summarize the 20 highest-spend alerts: flag counts, top brand and region, and what to investigate first."""
    ads, _ = read_outlier_ads(spark, data_dir)
    return narratives.summarize_alerts(
        alerts.anomaly_alerts(ads, kind, brand, DIGEST_ALERT_LIMIT)
    )


def outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend and cost-per-click z-scores of each flagged ad row."""
    return alerts.outlier_scores(*read_outlier_ads(spark, data_dir))


def list_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct advertising brands with their sort positions."""
    return alerts.list_brands(read_labels(spark, data_dir, ADS, "brand"))


def campaign_trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a campaign's spend spikes or drops relative to its trailing four weeks."""
    return leaks.campaign_trailing_anomalies(
        read_ads(spark, data_dir, ["brand", "campaign_name"])
    )


def repeated_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's baseline spend by iterative sigma clipping, so large outliers don't mask smaller ones."""
    return leaks.repeated_outlier_clipping(read_ads(spark, data_dir, ["brand"]))


def narrate_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each brand's alerts and explain its budget allocation."""
    return narratives.narrate_findings(
        read_flagged_ads(spark, data_dir, narratives.NARRATIVE_INPUTS)
    )
