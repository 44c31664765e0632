"""Tests for cleaning, quarantine and the data quality report, using hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from adtally.cleaning import profiles, queries
from adtally.cleaning.copies import ROW_KEY
from adtally.cleaning.outliers import Baseline, flag_outliers
from adtally.cleaning.quarantine import get_dropped_rows
from adtally.cleaning.rows import clean_ad_rows, clean_campaigns
from adtally.plans.cleaning_run import clean_exports
from adtally.sources.feeds import ADS, read_feed
from adtally.sources.scratch import stage
from adtally.warehouse.rows import read_ads
from tests.comparing import assert_same_rows, get_final_plan
from tests.exports import DEFAULT_RECEIVED_AT, make_ad, day, table, write_exports


def test_clean_ad_table(spark, worked_dir):
    assert sorted(queries.clean_campaigns(spark, worked_dir).collect()) == [
        (
            "Brand A",
            day(1),
            "Bof",
            "Paused",
            "Canada",
            40,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            -100,
            0,
            0,
            0,
        ),
        (
            "Brand A",
            day(1),
            "Tof_Sale",
            "Active",
            "India",
            50,
            500,
            5,
            0,
            25,
            1,
            10,
            100,
            0.5,
            -50,
            1,
            0,
            0,
        ),
        (
            "Brand A",
            day(1),
            "Tof_Sale",
            "Active",
            "India",
            100,
            1000,
            10,
            2,
            300,
            1,
            10,
            100,
            3,
            200,
            0,
            0,
            0,
        ),
        (
            "Brand A",
            day(3, 15),
            "Tof_Sale",
            "Active",
            "India",
            60,
            600,
            6,
            1,
            120,
            1,
            10,
            100,
            2,
            100,
            0,
            0,
            0,
        ),
        (
            "Brand B",
            day(1, 5),
            "Unknown",
            "Unknown",
            "Unknown",
            0,
            200,
            4,
            1,
            80,
            2,
            0,
            0,
            0,
            0,
            1,
            0,
            0,
        ),
        (
            "Brand B",
            day(2, 2),
            "Mof",
            "Active",
            "Qatar",
            5000,
            10000,
            50,
            5,
            15000,
            0.5,
            100,
            500,
            3,
            200,
            0,
            1,
            1,
        ),
    ]


def test_clean_store_table(spark, worked_dir):
    assert_same_rows(
        queries.clean_sales(spark, worked_dir),
        [
            ("Brand A", day(1), "1001", "Online Store", "India", 500.0, 50.0, 1.0),
            ("Brand A", day(1), "Unknown", "Social", "Canada", 200.0, 0.0, 1.0),
            ("Brand B", day(1, 3), "1003", "Unknown", "Qatar", 100.0, 150.0, 0.0),
        ],
    )


def test_deduplication_compares_raw_text_and_treats_missing_values_as_equal(
    spark, tmp_path
):
    earlier = datetime(2026, 1, 2)
    duplicate_rows = [
        make_ad(clicks=None),
        make_ad(clicks="N/A", received=earlier),
        make_ad(clicks=""),
    ]
    distinct_rows = [
        make_ad(clicks="NAN"),
        make_ad(clicks="10.0"),
        make_ad(),
        make_ad(ad_id=0),
        make_ad(clicks="2", purchases=None),
        make_ad(clicks="1", purchases="02"),
    ]
    raw_df = read_feed(
        spark, write_exports(tmp_path, duplicate_rows + distinct_rows), ADS
    )
    arrivals_df = clean_ad_rows(raw_df, keep=["arrived_at"]).select("arrived_at")
    assert_same_rows(
        arrivals_df, [[earlier]] + [[DEFAULT_RECEIVED_AT]] * len(distinct_rows)
    )


def test_missing_column_fails_fast(spark, worked_dir):
    with pytest.raises(ValueError, match="clicks_all"):
        clean_campaigns(read_feed(spark, worked_dir, ADS).drop("clicks_all"))


def test_exactly_two_stddevs_and_constant_columns_are_not_outliers(spark):
    df = table(
        spark, "spend_inr double, cpc_inr double", [(0.0, 0.1)] * 4 + [(0.7, 0.1)]
    ).repartition(3)
    assert flag_outliers(df).filter("is_unusual_spend + is_unusual_cpc > 0").isEmpty()


def test_merged_batch_moments_match_full_dataset(worked_ads):
    baselines = [
        Baseline.of(worked_ads.filter(f"brand = '{brand}'"))
        for brand in ("None", "Brand A", "Brand B")
    ]
    merged = baselines[0].merge(baselines[1]).merge(baselines[2]).merge(baselines[0])
    assert_same_rows(merged, Baseline.of(worked_ads))


def test_deduplication_keeps_earliest_row_across_partitions(spark, tmp_path):
    timestamps = [
        DEFAULT_RECEIVED_AT + timedelta(minutes=minute // 2) for minute in range(40)
    ]
    rows = [
        make_ad(day=text, received=ts)
        for text in ("1-1-2026", "NaN", "NAN")
        for ts in timestamps
    ]
    raw_df = read_feed(spark, write_exports(tmp_path, rows), ADS).repartition(5)
    expected = [
        (text, ts, "duplicate")
        for text in ("1-1-2026", "NaN", "NAN")
        for ts in timestamps[1:]
    ]
    expected += [
        ("NaN", DEFAULT_RECEIVED_AT, "missing_date"),
        ("NAN", DEFAULT_RECEIVED_AT, "invalid_date"),
    ]
    assert_same_rows(
        get_dropped_rows(raw_df, ADS).select("report_date", "received_at", "reason"),
        expected,
    )


def test_clean_exports_writes_tables_and_quality_report(spark, worked_dir, tmp_path):
    release = clean_exports(spark, worked_dir, str(tmp_path))
    counts = {
        (row.feed, row.metric): row.metric_value
        for row in release.read("quality_report").collect()
    }
    common_metrics = (
        "raw_rows",
        "duplicates_removed",
        "invalid_dates",
        "clean_rows",
        "negative_cells",
    )
    assert [
        counts["ads", metric]
        for metric in (*common_metrics, "unknown_campaign_names", "repaired_rows")
    ] == [
        9,
        1,
        2,
        6,
        1,
        1,
        2,
    ]
    assert [counts["store", metric] for metric in common_metrics] == [5, 1, 1, 3, 1]
    assert [
        release.read(name).count() for name in ("campaigns_clean", "sales_clean")
    ] == [6, 3]
    assert ("ads", "spend_inr", 0, 1, 1) in release.read("numeric_profile").collect()
    assert ("store", 4, 1, day(1), day(1, 3)) in release.read("date_profile").collect()


def test_deduplication_avoids_sort_and_shuffles_only_requested_labels(
    spark, worked_dir
):
    plan = get_final_plan(
        read_ads(spark, worked_dir, ["region"]).select("region", "spend_inr")
    )
    (exchange,) = (line for line in plan.splitlines() if "Exchange" in line)
    assert "SortAggregate" not in plan and exchange.count("#") == len(
        ["region", *ROW_KEY]
    )


def test_stages_only_the_ratio_used_for_outlier_detection(spark, worked_dir):
    clean_df = clean_campaigns(read_feed(spark, worked_dir, ADS))
    staged_df = spark.read.parquet(*clean_df.inputFiles())
    assert {"ctr_pct", "cpc_inr", "cpm_inr", "roas", "roi_pct"} & set(
        staged_df.columns
    ) == {"cpc_inr"}
    unflagged_df = clean_ad_rows(read_feed(spark, worked_dir, ADS))
    assert_same_rows(clean_df.drop("is_unusual_spend", "is_unusual_cpc"), unflagged_df)


def test_clean_exports_scales_partitions_with_row_count(spark, tmp_path, monkeypatch):
    def get_partition_settings() -> list[str | None]:
        return [
            spark.conf.get(f"spark.sql.{name}", None)
            for name in ("shuffle.partitions", "files.minPartitionNum")
        ]

    original_settings = get_partition_settings()
    captured_settings = []
    monkeypatch.setattr("adtally.session.ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        "adtally.plans.cleaning_run.stage",
        lambda df: captured_settings.append(get_partition_settings()) or stage(df),
    )
    exports_dir = write_exports(tmp_path / "in", [make_ad(ad_id=i) for i in range(95)])
    assert (
        clean_exports(spark, exports_dir, f"{tmp_path}/out")
        .read("campaigns_clean")
        .count()
        == 95
    )
    assert captured_settings == [["10", "10"]] * 2
    assert get_partition_settings() == original_settings


def test_numeric_profile_groups_only_rows_with_invalid_numbers(
    spark, tmp_path, monkeypatch
):
    grouped_by_feed = {}
    original_parse = profiles.parse_for_profiling
    monkeypatch.setattr(
        profiles,
        "parse_for_profiling",
        lambda raw_df, feed: grouped_by_feed.setdefault(
            feed.name, original_parse(raw_df, feed)
        ),
    )
    # The invalid values are synthetic.
    invalid_rows = [
        make_ad(spend=None),
        make_ad(spend="NA"),
        make_ad(spend="7d"),
        make_ad(spend="-1"),
        make_ad(spend="-1", brand="BRAND A"),
    ]
    exports_dir = write_exports(
        tmp_path,
        [*invalid_rows, make_ad(spend="-0"), *(make_ad(ad_id=i) for i in range(20))],
    )
    assert ("ads", "spend_inr", 1, 1, 2) in queries.numeric_profile(
        spark, exports_dir
    ).collect()
    assert (
        grouped_by_feed["ads"].count() == 4
        and "campaign_name" not in grouped_by_feed["ads"].columns
    )
