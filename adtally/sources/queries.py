"""Read and validate the uploaded CSV files in a folder's ``export_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.csv_records import validate_files
from adtally.sources.feeds import ADS, STORE, Feed, read_input
from adtally.sources.landing import land_uploads, load_feed
from adtally.sources.releases import begin_release
from adtally.sources.scratch import create_scratch_folder


def _read_uploads(
    spark: SparkSession, data_dir: str, feed: Feed, output_dir: str | None
) -> DataFrame:
    landing_dir = create_scratch_folder(spark, "landing")
    land_uploads(read_input(spark, data_dir, "export_files"), landing_dir, (feed,))
    release = begin_release(spark, output_dir or create_scratch_folder(spark, "raw"))
    raw_df = load_feed(landing_dir, feed, release)
    release.publish()
    return raw_df.drop("spare_cells")


def read_ad_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded ad files into one raw text table, quarantining invalid files and records."""
    return _read_uploads(spark, data_dir, ADS, output_dir)


def read_store_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded store files into one raw text table, quarantining invalid files and records."""
    return _read_uploads(spark, data_dir, STORE, output_dir)


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploads before loading, reporting missing columns, ragged records, and empty or duplicate files."""
    return validate_files(read_input(spark, data_dir, "export_files"))
