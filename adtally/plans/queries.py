"""Pipeline entry points that read from an input directory. ``output_dir`` defaults to shared scratch space."""

from pyspark.sql import DataFrame, SparkSession

from adtally.cleaning.queries import clean_campaigns, clean_sales
from adtally.operators.filters import NO_SLICERS, Slicers
from adtally.plans import cleaning_run, csv_refresh, dashboard_refresh, warehouse_build
from adtally.session import run_concurrently
from adtally.sources.feeds import read_input
from adtally.sources.landing import land_uploads
from adtally.sources.releases import begin_release
from adtally.sources.scratch import create_scratch_folder


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write both feeds, and report each type of repair applied."""
    release = cleaning_run.clean_exports(
        spark, data_dir, output_dir or create_scratch_folder(spark, "clean")
    )
    return release.read("quality_report")


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean both feeds, build and validate the star schema, and return row counts for its tables and views."""
    output_dir = output_dir or create_scratch_folder(spark, "build")
    cleaning_run.store_clean_tables(spark, data_dir, f"{output_dir}/clean")
    return warehouse_build.build_warehouse(
        spark, f"{output_dir}/clean", f"{output_dir}/warehouse"
    ).read("row_counts")


def refresh_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a validated warehouse from the uploaded CSV files and return its control totals."""
    landing_dir = create_scratch_folder(spark, "landing")
    land_uploads(read_input(spark, data_dir, "export_files"), landing_dir)
    warehouse = csv_refresh.refresh_from_csv(
        spark, landing_dir, output_dir or create_scratch_folder(spark, "refresh")
    )
    return csv_refresh.control_totals(warehouse)


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Write the star schema, refresh all ten dashboard datasets from it, and return a summary of each dataset."""
    clean_dfs = run_concurrently(
        spark,
        [
            lambda: clean_campaigns(spark, data_dir),
            lambda: clean_sales(spark, data_dir),
        ],
    )
    warehouse = warehouse_build.write_star(
        *clean_dfs, begin_release(spark, create_scratch_folder(spark, "warehouse"))
    )
    return dashboard_refresh.publish_dashboard(
        warehouse, output_dir or create_scratch_folder(spark, "dashboard"), slicers
    )
