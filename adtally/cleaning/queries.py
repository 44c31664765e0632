"""Cleaning and profiling queries over a folder of exports. Output defaults to the shared scratch folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.cleaning import profiles, quarantine, rows
from adtally.operators.frames import union_all
from adtally.session import limit_rows_per_task, run_concurrently
from adtally.sources.feeds import ADS, FEEDS, STORE, Feed, read_feed
from adtally.sources.releases import begin_release, replace_table
from adtally.sources.scratch import pin, create_scratch_folder


def clean_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the ad feed: deduplicate, validate dates, repair numbers, normalize labels, add ratios, flag outliers."""
    cleaned = rows.clean_campaigns(read_feed(spark, data_dir, ADS))
    return replace_table(
        cleaned, output_dir or create_scratch_folder(spark, "clean"), "campaigns_clean"
    )


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the store feed: deduplicate, validate dates, repair numbers, normalize labels and order IDs."""
    cleaned = rows.clean_sales(read_feed(spark, data_dir, STORE))
    return replace_table(
        cleaned, output_dir or create_scratch_folder(spark, "clean"), "sales_clean"
    )


def quarantine_dropped_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write dropped rows to quarantine tables and return the excluded spend and revenue by brand."""
    release = begin_release(
        spark, output_dir or create_scratch_folder(spark, "quarantine")
    )

    def quarantine_feed(feed: Feed) -> DataFrame:
        dropped_rows = quarantine.get_dropped_rows(
            read_feed(spark, data_dir, feed), feed
        )
        return quarantine.losses_by_brand(
            release.write(f"{feed.name}_quarantine", dropped_rows), feed
        )

    losses = run_concurrently(spark, [partial(quarantine_feed, feed) for feed in FEEDS])
    release.publish()
    return union_all(losses)


def _count_defects(raw: DataFrame, feed: Feed) -> DataFrame:
    return profiles.count_defects(profiles.parse_for_profiling(raw, feed), feed)


def _count_defects_without_labels(raw: DataFrame, feed: Feed) -> DataFrame:
    return _count_defects(raw, feed.with_texts(()))


def _count_invalid_numbers(raw: DataFrame, feed: Feed) -> DataFrame:
    return _count_defects_without_labels(
        profiles.filter_invalid_number_rows(raw, feed), feed
    )


def _profile_feeds(
    spark: SparkSession,
    data_dir: str,
    count_fn: Callable[[DataFrame, Feed], DataFrame],
    report_fn: Callable[[profiles.Counters], DataFrame],
) -> DataFrame:
    exports = {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}
    with limit_rows_per_task(*exports.values()):
        return pin(
            report_fn({feed: count_fn(raw, feed) for feed, raw in exports.items()})
        )


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicates in each raw feed."""
    return _profile_feeds(
        spark, data_dir, _count_defects_without_labels, profiles.duplicate_profile
    )


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's date range and its count of distinct rows without a valid date."""
    return _profile_feeds(
        spark, data_dir, _count_defects_without_labels, profiles.date_profile
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable and negative values in each numeric column, before repair."""
    return _profile_feeds(
        spark, data_dir, _count_invalid_numbers, profiles.numeric_profile
    )


def unknown_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Unknown values in each label column, after cleaning."""
    return _profile_feeds(spark, data_dir, _count_defects, profiles.unknown_profile)
