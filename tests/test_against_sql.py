"""Check that every query with reference SQL returns the same columns, types and rows as DuckDB."""

import re

import pytest

from adtally.crosscheck import find_sql_files, build_standalone_sql
from adtally.registry import discover_queries
from tests.comparing import assert_matches_sql, get_final_plan
from tests.exports import make_ad, make_edge_case_rows, write_exports

QUERIES = discover_queries()
QUERIES_SENSITIVE_TO_EDGE_CASES = (
    "allocate_budget",
    "anomaly_alerts_by_brand",
    "campaign_rename_groups",
    "daily_detail",
    "export_campaign_csv",
    "kpi_summary",
    "maintain_warehouse",
    "merge_ad_restatements",
    "quarantine_dropped_rows",
    "rank_by_metric",
    "restated_monthly_performance",
    "upsert_dim_campaign",
)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in find_sql_files()])
def test_query_matches_sql(spark, small_dir, name):
    result_df = QUERIES[name](spark, small_dir)
    assert_matches_sql(result_df, build_standalone_sql(name), small_dir)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython", get_final_plan(result_df)
    )


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("awkward"), *make_edge_case_rows(seed=5)
    )


@pytest.mark.parametrize("name", QUERIES_SENSITIVE_TO_EDGE_CASES)
def test_query_matches_sql_on_edge_cases(
    spark, awkward_dir, as_if_large, with_settings, name
):
    with_settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), build_standalone_sql(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    ["build_warehouse", "executive_kpis", "allocate_budget", "incremental_ad_load"],
)
def test_query_matches_sql_without_valid_rows(spark, tmp_path, name):
    data_dir = write_exports(tmp_path, [make_ad(day="NAN")])
    assert_matches_sql(
        QUERIES[name](spark, data_dir), build_standalone_sql(name), data_dir
    )


@pytest.mark.parametrize(
    ("name", "row_id", "statement"),
    [
        ("fact_campaign_performance", "perf_id", "ad_fact_rows"),
        ("fact_sales", "sale_id", "sales_fact_rows"),
    ],
)
def test_fact_table_matches_sql_and_has_unique_ids(
    spark, small_dir, as_if_large, name, row_id, statement
):
    fact_df = QUERIES[name](spark, small_dir)
    assert_matches_sql(fact_df.drop(row_id), build_standalone_sql(statement), small_dir)
    assert fact_df.selectExpr(f"count(DISTINCT {row_id}) = count(*)").first()[0]
