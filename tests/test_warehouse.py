"""Tests for building, validating and reopening the warehouse, and for the jobs and CLI commands that use it."""

from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from adtally import cli
from adtally.cleaning.queries import clean_campaigns, clean_sales
from adtally.dashboard import datasets, measures
from adtally.dashboard.datasets import daily_trend
from adtally.operators.filters import Slicers
from adtally.plans import csv_refresh
from adtally.plans.dashboard_refresh import publish_dashboard
from adtally.plans.warehouse_build import BrokenWarehouse, build_warehouse
from adtally.sources.feeds import ADS, STORE
from adtally.sources.releases import (
    get_current_release,
    list_published_releases,
    replace_table,
)
from adtally.sources.scratch import pin
from adtally.warehouse import checks, star
from adtally.warehouse.catalog import Warehouse, open_warehouse
from tests.comparing import assert_same_rows, get_final_plan, get_shuffled_columns
from tests.exports import day


@pytest.fixture(scope="module")
def clean_dir(spark, worked_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("clean"))
    clean_campaigns(spark, worked_dir, folder)
    clean_sales(spark, worked_dir, folder)
    return folder


@pytest.fixture(scope="module")
def warehouse_dir(spark, clean_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, clean_dir, folder)
    return folder


@pytest.fixture(scope="module")
def warehouse(spark, warehouse_dir):
    return open_warehouse(spark, warehouse_dir)


def test_new_session_resolves_tables_and_views_by_name(spark, warehouse_dir):
    new_session = spark.newSession()
    open_warehouse(new_session, warehouse_dir).register()
    campaigns_df = new_session.sql(
        "SELECT campaign_id, campaign_name FROM dim_campaign"
    )
    assert_same_rows(
        campaigns_df, enumerate(["Bof", "Tof_Sale", "Mof", "Unknown"], start=1)
    )
    assert_same_rows(
        new_session.sql("SELECT week FROM dim_date"), [[0], [0], [1], [5], [10]]
    )
    assert (
        new_session.sql("SELECT sum(store_revenue_inr) FROM kpi_summary").first()[0]
        == 2100
    )


def test_failed_build_is_not_published_and_rerun_is_idempotent(
    spark, clean_dir, warehouse_dir, warehouse, monkeypatch
):
    input_paths = sorted(Path(clean_dir).rglob("*"))
    initial_release = get_current_release(spark, warehouse_dir)
    with monkeypatch.context() as patch, pytest.raises(
        BrokenWarehouse, match="foreign_key"
    ):
        patch.setattr(
            star, "observed_dates", lambda ads, sales: ads.select("date_id").distinct()
        )
        build_warehouse(spark, clean_dir, warehouse_dir)
    assert get_current_release(spark, warehouse_dir) == initial_release

    assert (
        build_warehouse(spark, clean_dir, warehouse_dir)
        == get_current_release(spark, warehouse_dir)
        != initial_release
    )
    for name, rebuilt_df in open_warehouse(spark, warehouse_dir).tables.items():
        assert_same_rows(
            rebuilt_df.drop("perf_id", "sale_id"),
            warehouse.tables[name].drop("perf_id", "sale_id"),
        )
    assert sorted(Path(clean_dir).rglob("*")) == input_paths


def test_build_fails_fast_on_missing_clean_table_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="campaigns_clean"):
        build_warehouse(spark, str(tmp_path), str(tmp_path / "warehouse"))
    replace_table(spark.range(1), str(tmp_path), "campaigns_clean")
    with pytest.raises(ValueError, match="schema"):
        build_warehouse(spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_data_quality_checks_detect_injected_violations(warehouse):
    tables = dict(warehouse.tables)
    tables["dim_date"] = tables["dim_date"].union(
        tables["dim_date"].filter("month = 1")
    )
    tables["dim_campaign"] = tables["dim_campaign"].filter("campaign_id <> 2")
    tables["fact_sales"] = tables["fact_sales"].selectExpr(
        "* EXCEPT (channel_id)", "nullif(channel_id, 1) AS channel_id"
    )
    assert_same_rows(
        checks.check_keys(tables).filter("NOT passed").drop("passed"),
        [
            ("primary_key", "dim_date", "date_id", 8, 3),
            ("foreign_key", "fact_campaign_performance", "campaign_id", 6, 3),
            ("foreign_key", "fact_sales", "channel_id", 3, 1),
        ],
    )
    assert checks.check_not_null(tables).filter("NOT passed").collect() == [
        ("fact_sales", "channel_id", 3, 1, False)
    ]
    row_counts_df = checks.check_row_counts(
        {}, {"nothing": tables["dim_date"].filter("year = 1")}
    )
    assert row_counts_df.collect() == [("nothing", "view", 0, False)]


def test_date_slicer_prunes_partitions_and_unused_columns(warehouse, with_settings):
    with_settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_final_plan(daily_trend(warehouse.ads, Slicers(date_from=day(2, 2))))
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_campaign_performance" in line
    )
    assert ">= 2026-02-01" in scan.partition("PartitionFilters")[2]
    assert "GreaterThanOrEqual(date_id,2026-02-02)" in scan
    assert "impressions" not in scan


@pytest.mark.parametrize("module", [datasets, measures])
def test_mom_comparison_scans_only_one_brand_and_two_months(
    warehouse, with_settings, monkeypatch, module
):
    with_settings({"spark.sql.maxMetadataStringLength": 1000})
    monkeypatch.setattr(module, "pin", lambda df: df)
    week_slicers = Slicers(day(3, 9), day(3, 15), brand="Brand A")
    dim_date_df = warehouse.tables["dim_date"]
    if module is datasets:
        result_df = datasets.executive_kpis(
            warehouse.ads, warehouse.sales, week_slicers, dim_date_df
        )
    else:
        result_df = measures.mom_spend_change(
            warehouse.ads, dim_date_df, slicers=week_slicers
        )
    scans = [
        line
        for line in get_final_plan(result_df).splitlines()
        if "FileScan" in line and "/fact_" in line
    ]
    assert scans and all("EqualTo(brand,Brand A)" in scan for scan in scans)
    assert all(
        ">= 2026-02-01" in scan.partition("PartitionFilters")[2] for scan in scans
    )


def test_open_warehouse_triggers_no_spark_jobs_regardless_of_size(
    spark, warehouse_dir, as_if_large
):
    tracker = spark.sparkContext.statusTracker()
    spark.range(1).collect()
    last_job_id = max(tracker.getJobIdsForGroup())
    open_warehouse(spark, warehouse_dir).register()
    assert max(tracker.getJobIdsForGroup()) == last_job_id
    assert spark.sql("SELECT sum(store_sales_inr) FROM daily_detail").first()[0] == 2100


def test_slicers_apply_to_every_published_dataset(spark, warehouse, tmp_path):
    manifest_df = publish_dashboard(
        warehouse, str(tmp_path), Slicers(date_to=day(1, 31), brand="Brand A")
    )
    assert {row.spend_total for row in manifest_df.collect()} == {190.0, None}
    channels_df = get_current_release(spark, str(tmp_path)).read("channel_revenue")
    assert_same_rows(
        channels_df, [("Online Store", 500.0, 450.0), ("Social", 200.0, 200.0)]
    )


@pytest.mark.parametrize(
    "slicers",
    [
        Slicers(),
        Slicers(day(2, 2), day(3, 14)),
        Slicers(date_from=day(2), brand="Brand A", region="India"),
        Slicers(region="India", ad_brand="Brand A"),
        Slicers(brand="Nobody"),
    ],
)
def test_all_datasets_are_built_from_one_scan_per_fact_table(
    spark, warehouse, tmp_path, count_reads, slicers
):
    tables = dict(warehouse.tables)
    read_counters = []
    row_counts = []
    for name, df in {
        "fact_campaign_performance": warehouse.ads,
        "fact_sales": warehouse.sales,
    }.items():
        # Synthetic edge cases: duplicate rows with some columns set to null.
        null_col_sets = [
            {"date_id"},
            {"campaign_name", "sales_channel", "region", "clicks", "total_sales_inr"},
        ]
        nulled_dfs = (
            df.selectExpr(*("NULL" if col in null_cols else col for col in df.columns))
            for null_cols in null_col_sets
        )
        tables[name], counter = count_reads(
            reduce(DataFrame.union, nulled_dfs, df).coalesce(1)
        )
        read_counters.append(counter)
        row_counts.append(3 * df.count())
    manifest_rows = publish_dashboard(
        Warehouse(tables.get), str(tmp_path), slicers
    ).collect()
    assert [counter.value for counter in read_counters] == row_counts

    ads = pin(tables["fact_campaign_performance"])
    sales = pin(tables["fact_sales"])
    inputs = {"executive_kpis": [ads, sales], "channel_revenue": [sales]}
    assert len(manifest_rows) == 10
    for name, *_ in manifest_rows:
        expected_df = getattr(datasets, name)(*inputs.get(name, [ads]), slicers)
        assert_same_rows(
            get_current_release(spark, str(tmp_path)).read(name), expected_df
        )


def test_csv_refresh_resumes_and_deduplicates_redelivered_records(
    spark, tmp_path, monkeypatch
):
    headers = [field.header for field in ADS.fields]
    values = ["a", "1-1-2026", "c", "active", "India", "10", "1", "1", "1", "30"]
    landing_files = {
        "ads/1_plain.csv": [headers, values],
        "ads/2_reversed_with_an_empty_spare.csv": [
            ["Ad ID", *reversed(headers)],
            ["NA", *reversed(values)],
        ],
        "ads/3_with_spares.csv": [
            [*headers, "Ad ID", "Note"],
            [*values, "7", "x"],
            [*values, "x", "7"],
        ],
        "ads/sent again.csv": [["Note", *headers, "Ad ID"], ["x", *values, "7"]],
        "store/4_orders.csv": [
            [field.header for field in STORE.fields],
            ["b", "2-2-2026", "1", "c", "r", "9", "2", "1"],
        ],
    }
    for name, records in landing_files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(map(",".join, records)))

    def fail_build(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(csv_refresh, "build_warehouse", fail_build)
        csv_refresh.refresh_from_csv(spark, str(tmp_path), f"{tmp_path}/out", "monday")
    totals_df = csv_refresh.control_totals(
        csv_refresh.refresh_from_csv(spark, str(tmp_path), f"{tmp_path}/out", "monday")
    )
    assert_same_rows(
        totals_df,
        [
            (day(1), "A", 3, 0, 0, 30.0, 90.0, 0.0),
            (day(2), "B", 0, 1, 0, 0.0, 0.0, 7.0),
        ],
    )
    assert [
        len(list_published_releases(spark, f"{tmp_path}/out/{step}"))
        for step in ("raw", "clean")
    ] == [1, 1]


def test_cli_commands_read_published_warehouse(warehouse_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "budget",
                warehouse_dir,
                "--budget",
                "10000",
                "--region",
                "Qatar",
                "--csv",
                str(tmp_path),
            ]
        )
        == 0
    )
    (csv_path,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert (
        csv_path.read_text().splitlines()[1]
        == "Brand B,Qatar,3.00,100.00,10000,weighted_by_roas"
    )
    assert cli.main(["sql", warehouse_dir, "DROP VIEW kpi_summary"]) == 1
    assert "only a plain query" in capsys.readouterr().err


def test_cli_ask_resolves_follow_up_questions_from_previous_answers(
    warehouse_dir, capsys
):
    questions = [
        "Which campaign had the worst CPC in January?",
        "What was its ROAS?",
        "Break that down by region",
    ]
    assert cli.main(["ask", warehouse_dir, *questions]) == 0
    stdout = capsys.readouterr().out
    assert all(
        expected in stdout
        for expected in (
            "Tof_Sale: CPC INR 10.00",
            "Tof_Sale: ROAS 2.17",
            "India: ROAS 2.17",
        )
    )


def test_ad_fact_is_shuffled_once_and_preserves_input_ratios(
    worked_ads, as_if_large, with_large_months
):
    ads = worked_ads.filter("month_start = '2026-01-01'").selectExpr(
        "* EXCEPT (roas)",
        "CASE spend_inr WHEN 40 THEN 7d WHEN 50 THEN NULL ELSE roas END AS roas",
    )
    fact_df = star.fact_campaign_performance(
        ads, star.dim_campaign(ads), for_storage=True
    )
    (shuffled_columns,) = (
        columns for columns in get_shuffled_columns(fact_df) if "spend_inr" in columns
    )
    assert not shuffled_columns & {"roas", "campaign_name"}
    assert_same_rows(fact_df.select(*ads.columns), ads)
