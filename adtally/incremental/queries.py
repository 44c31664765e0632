"""Backfills that replay a directory of exports through the incremental loads in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from adtally.incremental import restatements
from adtally.incremental.ad_load import IncrementalAdLoader
from adtally.incremental.batches import split_into_calendar_batches
from adtally.incremental.campaign_keys import CampaignDimension
from adtally.incremental.warehouse_load import IncrementalWarehouseLoader
from adtally.sources.feeds import ADS, FEEDS, read_feed
from adtally.sources.scratch import create_scratch_folder, stage
from adtally.warehouse.rows import labels_by_day, read_ads
from adtally.warehouse.star import CAMPAIGN_LABELS


def incremental_ad_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the clean ad table in quarterly batches, handling late and redelivered rows, and return the load log."""
    loader = IncrementalAdLoader(
        spark, output_dir or create_scratch_folder(spark, "ad-load")
    )
    for start, raw in split_into_calendar_batches(
        read_feed(spark, data_dir, ADS), months=3
    ):
        loader.apply(raw, start)
    return loader.log()


def upsert_dim_campaign(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the campaign dimension in quarterly batches, keeping surrogate keys stable."""
    dimension = CampaignDimension(
        spark, output_dir or create_scratch_folder(spark, "campaigns")
    )
    for start, raw in split_into_calendar_batches(
        read_feed(spark, data_dir, ADS), months=3
    ):
        dimension.apply(labels_by_day(raw, ADS, *CAMPAIGN_LABELS), start)
    return dimension.read()


def merge_ad_restatements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed in six-month batches, keeping only the latest version per ad and day."""
    ad_days = restatements.LatestAdDays(
        spark, output_dir or create_scratch_folder(spark, "ad-days")
    )
    for _, raw in split_into_calendar_batches(
        read_feed(spark, data_dir, ADS), months=6
    ):
        ad_days.apply(raw)
    return ad_days.read()


def restated_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals from the latest version per ad and day with totals that double-count restatements."""
    return restatements.restated_monthly_performance(
        stage(read_ads(spark, data_dir, keep=["ad_id", "arrived_at"]))
    )


def maintain_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both feeds into a stored star schema in quarterly batches, and report the months that each load changed."""
    loader = IncrementalWarehouseLoader(
        spark, output_dir or create_scratch_folder(spark, "warehouse")
    )
    batches_by_feed = {
        feed: dict(
            split_into_calendar_batches(read_feed(spark, data_dir, feed), months=3)
        )
        for feed in FEEDS
    }
    for start in sorted(set().union(*batches_by_feed.values())):
        loader.apply(
            {
                feed: batches[start]
                for feed, batches in batches_by_feed.items()
                if start in batches
            },
            start,
        )
    return loader.report()
