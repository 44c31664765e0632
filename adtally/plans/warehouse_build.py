"""Warehouse pipeline: builds and validates the star schema from the clean tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.cleaning.rows import CAMPAIGNS_CLEAN_SCHEMA, SALES_CLEAN_SCHEMA
from adtally.operators.joins import JoinFigures
from adtally.reports.views import BRAND_DAY_KEYS, sales_by_brand_day
from adtally.session import run_concurrently
from adtally.sources.releases import Release, begin_release, read_table
from adtally.warehouse import checks, star
from adtally.warehouse.catalog import Warehouse
from adtally.warehouse.rows import as_ad_rows, as_sales_rows

log = logging.getLogger(__name__)


class BrokenWarehouse(RuntimeError):
    """Raised when a build fails a key or not-null check. The build is not published."""


def write_star(
    campaigns_clean: DataFrame, sales_clean: DataFrame, release: Release
) -> Warehouse:
    """Write the dimension tables and month-partitioned fact tables to a release that the caller publishes."""
    ads_df = as_ad_rows(campaigns_clean)
    sales_df = as_sales_rows(sales_clean)
    campaigns_df, channels_df = run_concurrently(
        release.spark,
        [lambda: star.dim_campaign(ads_df), lambda: star.dim_channel(sales_df)],
    )
    table_builders = {
        "fact_campaign_performance": lambda: star.fact_campaign_performance(
            ads_df, campaigns_df, for_storage=True
        ),
        "fact_sales": lambda: star.fact_sales(sales_df, channels_df, for_storage=True),
        "dim_date": lambda: star.dim_date(ads_df, sales_df),
        "dim_campaign": lambda: campaigns_df,
        "dim_channel": lambda: channels_df,
    }

    def write_table(name: str) -> None:
        release.write(
            name,
            table_builders[name](),
            ["month_start"] if name.startswith("fact_") else [],
        )

    def write_daily_sales() -> JoinFigures:
        return JoinFigures.of(
            ads_df,
            release.write("sales_by_brand_day", sales_by_brand_day(sales_df)),
            BRAND_DAY_KEYS,
        )

    *_, sales_join_stats = run_concurrently(
        release.spark,
        [*(partial(write_table, name) for name in table_builders), write_daily_sales],
    )
    return Warehouse.of_release(release, sales_join_stats)


def verify(warehouse: Warehouse, release: Release) -> dict[str, list[dict]]:
    """Run all checks, write their results to the release, and return the failures by check type."""
    tables = warehouse.tables
    columns_by_table = {name: df.columns for name, df in tables.items()}
    check_builders = {
        "row_counts": lambda: checks.check_row_counts(tables, warehouse.views),
        "null_checks": lambda: checks.check_not_null(tables, columns_by_table),
        "key_checks": lambda: checks.check_keys(tables),
    }

    def run_check(name: str) -> list[dict]:
        results_df = release.write(name, check_builders[name]().repartition(1))
        return [row.asDict() for row in results_df.filter("NOT passed").collect()]

    return dict(
        zip(
            check_builders,
            run_concurrently(
                release.spark, [partial(run_check, name) for name in check_builders]
            ),
        )
    )


def build_warehouse(
    spark: SparkSession, clean_dir: str, warehouse_dir: str, run_name: str | None = None
) -> Release:
    """Rebuild the warehouse from the clean tables, validate it, and publish it in place of the old one.

    A failed key or not-null check raises ``BrokenWarehouse``, and the old warehouse stays in use. An
    empty table or view may be valid, so it is only logged and listed under ``empty`` in the release metadata.
    """
    campaigns_clean = read_table(
        spark, clean_dir, "campaigns_clean", CAMPAIGNS_CLEAN_SCHEMA
    )
    sales_clean = read_table(spark, clean_dir, "sales_clean", SALES_CLEAN_SCHEMA)
    release = begin_release(spark, warehouse_dir, run_name)
    warehouse = write_star(campaigns_clean, sales_clean, release)
    failures = verify(warehouse, release)
    if violations := failures["null_checks"] + failures["key_checks"]:
        raise BrokenWarehouse(f"{release.path} failed these checks: {violations}")
    empty_relations = sorted(check["relation_name"] for check in failures["row_counts"])
    if empty_relations:
        log.warning("empty in %s: %s", release.path, ", ".join(empty_relations))
    release.publish(empty=empty_relations, sales_join=warehouse.sales_join)
    return release
