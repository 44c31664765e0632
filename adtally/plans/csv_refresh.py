"""Full refresh pipeline: loads a directory of uploaded CSV files into a validated warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.cleaning.outliers import EITHER_FLAG
from adtally.functions.arithmetic import total
from adtally.operators.frames import aggregate, union_all
from adtally.plans.cleaning_run import clean_feeds
from adtally.plans.warehouse_build import build_warehouse
from adtally.session import run_concurrently
from adtally.sources.feeds import FEEDS
from adtally.sources.landing import load_feed
from adtally.sources.releases import Release, begin_release, find_completed_release
from adtally.warehouse.catalog import Warehouse, open_warehouse


def _load_raw_tables(
    spark: SparkSession, landing_dir: str, raw_dir: str, run_name: str | None
) -> Release:
    release = begin_release(spark, raw_dir, run_name)
    run_concurrently(
        spark, [partial(load_feed, landing_dir, feed, release) for feed in FEEDS]
    )
    release.publish()
    return release


def refresh_from_csv(
    spark: SparkSession, landing_dir: str, output_dir: str, run_name: str | None = None
) -> Warehouse:
    """Ingest, clean and load all landed files into the ``raw``, ``clean`` and ``warehouse`` directories.

    Rows are deduplicated across files, so a file uploaded twice counts once. Each step is published only when
    complete, so the refresh is always safe to rerun. Reusing a ``run_name`` resumes an interrupted run,
    skipping its completed steps.
    """
    raw_dir, clean_dir, warehouse_dir = (
        f"{output_dir}/{layer}" for layer in ("raw", "clean", "warehouse")
    )
    raw_release = find_completed_release(spark, raw_dir, run_name) or _load_raw_tables(
        spark, landing_dir, raw_dir, run_name
    )
    if not find_completed_release(spark, clean_dir, run_name):
        clean_feeds(
            spark,
            {feed: raw_release.read(feed.table).drop("file_id") for feed in FEEDS},
            clean_dir,
            run_name,
        )
    if not find_completed_release(spark, warehouse_dir, run_name):
        build_warehouse(spark, clean_dir, warehouse_dir, run_name)
    return open_warehouse(spark, warehouse_dir)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and monetary totals per month and brand, for reconciliation with the source systems."""
    group_keys = ["month_start", "brand"]
    amount_columns = ["spend_inr", "conversion_value_inr", "net_revenue_inr"]
    combined_df = union_all(
        [
            warehouse.ads.selectExpr(
                *group_keys,
                f"{EITHER_FLAG} AS is_flagged",
                "spend_inr",
                "conversion_value_inr",
            ),
            warehouse.sales.selectExpr(*group_keys, "net_revenue_inr"),
        ]
    )
    return aggregate(
        combined_df,
        group_keys,
        "count(spend_inr) AS ad_rows",
        "count(net_revenue_inr) AS store_rows",
        "count_if(is_flagged) AS flagged_rows",
        *(f"coalesce({total(column)}, 0d) AS {column}" for column in amount_columns),
    )
