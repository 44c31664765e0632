"""Queries that build individual star schema tables and campaign histories from a directory of exports."""

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.feeds import ADS, STORE
from adtally.sources.scratch import stage
from adtally.warehouse import campaign_history, star
from adtally.warehouse.rows import (
    read_ads,
    read_labels_by_day,
    read_flagged_ads,
    read_labels,
    read_sales,
)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension shared by both fact tables from the dates in either feed."""
    return star.dim_date(
        read_labels_by_day(spark, data_dir, ADS),
        read_labels_by_day(spark, data_dir, STORE),
    )


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign dimension, with consecutive surrogate keys in label order."""
    return star.dim_campaign(read_labels(spark, data_dir, ADS, *star.CAMPAIGN_LABELS))


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales channel dimension, with consecutive surrogate keys in label order."""
    return star.dim_channel(read_labels(spark, data_dir, STORE, *star.CHANNEL_LABELS))


def fact_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ad fact table: every cleaned ad row with its date and campaign keys."""
    ads = read_flagged_ads(spark, data_dir)
    return star.fact_campaign_performance(ads, star.dim_campaign(ads))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: every cleaned order row with its date and channel keys and net revenue."""
    sales = stage(read_sales(spark, data_dir))
    return star.fact_sales(sales, star.dim_channel(sales))


def campaign_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's active and paused periods, with validity dates."""
    daily_statuses = read_labels_by_day(
        spark, data_dir, ADS, "brand", "campaign_name", "status"
    )
    return campaign_history.build_campaign_status_history(daily_statuses)


def campaign_rename_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed campaigns by shared ad IDs and compute each group's total spend."""
    ads = read_ads(spark, data_dir, ["brand", "campaign_name"])
    ads = read_ads(spark, data_dir, ["brand", "campaign_name"], keep=["ad_id"])
    return campaign_history.campaign_rename_groups(ads)
