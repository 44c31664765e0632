"""Cleaning pipeline: turns both raw exports into clean tables and a data quality report of all repairs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.cleaning import profiles
from adtally.cleaning.outliers import Baseline
from adtally.cleaning.rows import (
    ad_baseline_aggregates,
    clean_campaigns,
    clean_sales,
    repair_ads,
    repair_sales,
)
from adtally.session import limit_rows_per_task, run_concurrently
from adtally.sources.feeds import ADS, FEEDS, STORE, Feed, read_feed
from adtally.sources.releases import Release, begin_release
from adtally.sources.scratch import pin, stage


def _clean_and_count(
    raw: DataFrame, feed: Feed, release: Release
) -> tuple[DataFrame, DataFrame]:
    """Write the clean table and return it with its defect counts. Both read staged data to avoid parsing twice."""
    parsed_df = stage(profiles.parse_for_profiling(raw, feed))
    if feed.name == ADS.name:
        counts_df = pin(
            profiles.count_defects(parsed_df, feed, *ad_baseline_aggregates())
        )
        clean_df = release.write(
            "campaigns_clean",
            Baseline.from_values(counts_df.first()).add_flags(repair_ads(parsed_df)),
        )
    else:
        counts_df = pin(profiles.count_defects(parsed_df, feed))
        clean_df = release.write("sales_clean", repair_sales(parsed_df))
    written_count = clean_df.count()
    expected_count = counts_df.first().clean_rows
    if written_count != expected_count:
        raise RuntimeError(
            f"stored {written_count} clean {feed.name} rows, but counted {expected_count}"
        )
    return clean_df, counts_df


def clean_feeds(
    spark: SparkSession,
    raw: Mapping[Feed, DataFrame],
    output_dir: str,
    run_name: str | None = None,
) -> Release:
    """Publish ``campaigns_clean`` and ``sales_clean``, along with ``quality_report`` and four data profiles."""
    release = begin_release(spark, output_dir, run_name)
    with limit_rows_per_task(*raw.values()):
        results = run_concurrently(
            spark,
            [partial(_clean_and_count, df, feed, release) for feed, df in raw.items()],
        )
    clean_tables = {feed.name: clean_df for feed, (clean_df, _) in zip(raw, results)}
    defect_counts = {feed: counts_df for feed, (_, counts_df) in zip(raw, results)}
    report_builders = {
        "quality_report": partial(
            profiles.quality_report, campaigns_clean=clean_tables[ADS.name]
        ),
        "duplicate_profile": profiles.duplicate_profile,
        "date_profile": profiles.date_profile,
        "numeric_profile": profiles.numeric_profile,
        "unknown_profile": profiles.unknown_profile,
    }

    def write_report(name: str) -> None:
        release.write(name, report_builders[name](defect_counts).repartition(1))

    run_concurrently(spark, [partial(write_report, name) for name in report_builders])
    release.publish()
    return release


def clean_exports(spark: SparkSession, data_dir: str, output_dir: str) -> Release:
    """Run ``clean_feeds`` on the two exports in ``data_dir``."""
    return clean_feeds(
        spark, {feed: read_feed(spark, data_dir, feed) for feed in FEEDS}, output_dir
    )


def store_clean_tables(spark: SparkSession, data_dir: str, output_dir: str) -> Release:
    """Publish only the two clean tables for the exports in ``data_dir``, without counting repairs."""
    release = begin_release(spark, output_dir)
    ads_df = read_feed(spark, data_dir, ADS)
    orders_df = read_feed(spark, data_dir, STORE)
    with limit_rows_per_task(ads_df, orders_df):
        run_concurrently(
            spark,
            [
                lambda: release.write("campaigns_clean", clean_campaigns(ads_df)),
                lambda: release.write("sales_clean", clean_sales(orders_df)),
            ],
        )
    release.publish()
    return release
