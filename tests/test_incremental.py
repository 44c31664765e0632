"""Tests that incremental loads match a full load, are idempotent and recover from failures."""

from datetime import date, datetime

import pytest

from adtally.cleaning.rows import clean_campaigns
from adtally.crosscheck import build_standalone_sql
from adtally.incremental import queries, warehouse_load
from adtally.incremental.ad_load import IncrementalAdLoader
from adtally.incremental.campaign_keys import CampaignDimension
from adtally.incremental.restatements import LatestAdDays
from adtally.incremental.warehouse_load import IncrementalWarehouseLoader
from adtally.operators.joins import JoinFigures
from adtally.plans.queries import build_warehouse
from adtally.plans.warehouse_build import BrokenWarehouse
from adtally.reports.views import BRAND_DAY_KEYS
from adtally.sources.feeds import ADS, STORE, read_feed
from adtally.sources.releases import Release
from adtally.warehouse import star
from adtally.warehouse.catalog import open_warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, get_shuffled_columns
from tests.exports import EXAMPLE_ADS, make_ad, day, make_order, write_exports


@pytest.fixture
def raw(spark, tmp_path_factory):
    return lambda *rows: read_feed(
        spark, write_exports(tmp_path_factory.mktemp("batch"), rows), ADS
    )


def apply_with_failure_and_replay(loader, *batch_args) -> None:
    def fail_publish(*_, **__):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "publish", fail_publish)
        loader.apply(*batch_args)
    loader.apply(*batch_args)
    loader.apply(*batch_args)


def test_stored_flags_are_set_and_cleared_as_batches_arrive(spark, raw, tmp_path):
    loader = IncrementalAdLoader(spark, str(tmp_path))
    received = []
    batches = [
        [*(make_ad(ad_id=ad_id) for ad_id in range(3)), make_ad(spend="900")],
        [*(make_ad(ad_id=ad_id) for ad_id in range(9)), make_ad(day="NAN")],
        [make_ad(day="NAN")],
        [make_ad(spend="90000", day="2-4-2026")],
    ]
    for month, rows in enumerate(batches, start=1):
        if month == 2:
            apply_with_failure_and_replay(loader, raw(*rows), day(month))
        loader.apply(raw(*rows), day(month))
        received += rows
        assert_same_rows(loader.read(), clean_campaigns(raw(*received)))
    assert_same_rows(
        loader.log(),
        [
            (day(1), 4, 4, 0, 4, 0, 0),
            (day(2), 10, 6, 6, 10, 1, 1),
            (day(3), 1, 0, 0, 10, 1, 1),
            (day(4), 1, 1, 0, 11, 1, 1),
        ],
    )


def test_campaign_ids_never_change(spark, worked_ads, tmp_path, as_if_large):
    dimension = CampaignDimension(spark, str(tmp_path))
    dimension.apply(worked_ads.filter("date_id >= '2026-02-01'"), day(1))
    apply_with_failure_and_replay(dimension, worked_ads, day(4))
    assert_same_rows(
        dimension.read().drop("brand", "status", "region"),
        [
            (1, "Tof_Sale", day(1), day(1), day(3, 15)),
            (2, "Mof", day(1), day(2, 2), day(2, 2)),
            (3, "Bof", day(4), day(1), day(1)),
            (4, "Unknown", day(4), day(1, 5), day(1, 5)),
        ],
    )


def test_merge_keeps_latest_version_and_ignores_redelivered_rows(spark, raw, tmp_path):
    first_ts, second_ts, third_ts = (
        datetime(2026, 1, day_of_month) for day_of_month in (2, 3, 4)
    )
    ad_days = LatestAdDays(spark, str(tmp_path))
    ad_days.apply(
        raw(
            make_ad(ad_id=1, received=first_ts),
            make_ad(ad_id=2, purchases="9", received=second_ts),
            make_ad(),
        )
    )
    later_rows = [
        make_ad(ad_id=1, brand=None, purchases="1", received=second_ts),
        make_ad(ad_id=1, received=third_ts),
        make_ad(ad_id=2, purchases="8", spend="999", received=second_ts),
    ]
    apply_with_failure_and_replay(ad_days, raw(*later_rows))
    assert_same_rows(
        ad_days.read().select(
            "ad_id", "date_id", "brand", "purchases", "arrived_at", "versions"
        ),
        [
            (1, date(2026, 1, 1), "Unknown", 1.0, second_ts, 2),
            (2, date(2026, 1, 1), "Brand A", 9.0, second_ts, 2),
        ],
    )
    assert ad_days.set_aside().count() == 1


def test_merge_scans_each_batch_once_with_edge_case_rows(
    spark, raw, tmp_path, count_reads, with_large_months
):
    # Synthetic edge cases: duplicates, nulls and extreme dates.
    initial_rows = [
        make_ad(ad_id=1),
        make_ad(ad_id=1),
        make_ad(),
        make_ad(None, "10-10-1582", None, ad_id=2),
        make_ad(day="31-12-9999", ad_id=2),
    ]
    invalid_date_rows = [make_ad(*[None] * 10), make_ad(day="31-02-2026", ad_id=1)]
    later_rows = [
        *initial_rows,
        make_ad(ad_id=1, spend=None),
        make_ad(day="10-10-1582", ad_id=2, received=datetime(2026, 4, 1)),
    ]
    ad_days = LatestAdDays(spark, f"{tmp_path}/merged")
    scan_counts = []
    ad_days.apply(raw())
    for rows in (initial_rows, invalid_date_rows, later_rows, later_rows):
        batch_df, reads = count_reads(raw(*rows))
        ad_days.apply(batch_df)
        scan_counts.append(reads.value / len(rows))
    data_dir = write_exports(
        tmp_path / "data", initial_rows + invalid_date_rows + later_rows
    )
    assert_matches_sql(
        ad_days.read(), build_standalone_sql("merge_ad_restatements"), data_dir
    )
    assert ad_days.set_aside().count() == 1
    assert len(list(tmp_path.glob("merged/log/*.json"))) == 2
    assert scan_counts == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "query",
    [
        queries.incremental_ad_load,
        queries.upsert_dim_campaign,
        queries.merge_ad_restatements,
        queries.maintain_warehouse,
    ],
)
def test_rerun_ingests_late_arriving_rows(spark, tmp_path, query):
    output_dir = tmp_path / "output"
    initial_rows = [
        make_ad(ad_id=1),
        make_ad(ad_id=1, spend="7", received=datetime(2026, 3, 10)),
    ]
    query(
        spark,
        write_exports(tmp_path / "first", initial_rows, [make_order()]),
        str(output_dir),
    )
    late_rows = [
        make_ad(ad_id=1),
        make_ad(ad_id=1, received=datetime(2026, 3, 1)),
        make_ad(name="zebra", day="2-2-2026", ad_id=2),
    ]
    updated_dir = write_exports(
        tmp_path / "grown",
        initial_rows + late_rows,
        [make_order(), make_order(channel="social")],
    )
    assert_matches_sql(
        query(spark, updated_dir, str(output_dir)),
        build_standalone_sql(query.__name__),
        updated_dir,
    )
    assert_matches_sql(
        query(spark, updated_dir, str(output_dir)),
        build_standalone_sql(query.__name__),
        updated_dir,
    )
    assert len(list(output_dir.glob("log/*.json"))) == 2


def test_incremental_warehouse_matches_full_rebuild_and_preserves_keys(
    spark, raw, worked_dir, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/maintained"
    loader = IncrementalWarehouseLoader(spark, folder)
    loader.apply({ADS: raw(EXAMPLE_ADS[-1])}, day(1))
    second_batch = {ADS: raw(*EXAMPLE_ADS), STORE: read_feed(spark, worked_dir, STORE)}
    with monkeypatch.context() as patch, pytest.raises(
        BrokenWarehouse, match="foreign_key"
    ):
        patch.setattr(
            star, "observed_dates", lambda ads, sales: ads.select("date_id").distinct()
        )
        loader.apply(second_batch, day(4))
    assert open_warehouse(spark, folder).ads.select(
        "campaign_id", "is_unusual_spend"
    ).collect() == [(1, 0)]

    apply_with_failure_and_replay(loader, second_batch, day(4))
    incremental = open_warehouse(spark, folder)
    assert incremental.ads.filter("campaign_id = 1").select(
        "campaign_name", "is_unusual_spend"
    ).collect() == [("Mof", 1)]
    build_warehouse(spark, worked_dir, f"{tmp_path}/rebuilt")
    rebuilt = open_warehouse(spark, f"{tmp_path}/rebuilt/warehouse")
    surrogate_keys = ("perf_id", "sale_id", "campaign_id", "channel_id")
    for name, df in {**rebuilt.tables, **rebuilt.views}.items():
        assert_same_rows(
            {**incremental.tables, **incremental.views}[name].drop(*surrogate_keys),
            df.drop(*surrogate_keys),
        )


def test_warehouse_load_scans_each_batch_once_with_edge_case_rows(
    spark, tmp_path, count_reads, with_large_months
):
    # Synthetic edge cases: duplicates, nulls and extreme dates.
    ads = [
        *EXAMPLE_ADS,
        make_ad(*[None] * 10),
        make_ad(None, "1-1-0226", None),
        make_ad(day="10-10-1582"),
        make_ad(day="31-12-9999"),
    ]
    orders = [
        make_order(),
        make_order(),
        make_order(*[None] * 8),
        make_order(None, "2-2-2026", None, None),
    ]
    data_dir = write_exports(tmp_path / "data", ads, orders)
    folder = f"{tmp_path}/warehouse"
    loader = IncrementalWarehouseLoader(spark, folder)
    loader.apply({ADS: read_feed(spark, data_dir, ADS).limit(1)}, day(1))
    raw_ads, ad_reads = count_reads(read_feed(spark, data_dir, ADS))
    raw_orders, order_reads = count_reads(read_feed(spark, data_dir, STORE))
    loader.apply({ADS: raw_ads, STORE: raw_orders}, day(1))
    assert_matches_sql(
        loader.report(), build_standalone_sql("maintain_warehouse"), data_dir
    )
    assert_matches_sql(
        open_warehouse(spark, folder).tables["dim_date"],
        build_standalone_sql("dim_date"),
        data_dir,
    )
    assert (ad_reads.value, order_reads.value) == (len(ads), len(orders))


def test_hot_keys_use_stored_counts_with_fallback_to_fact_table(
    spark, raw, tmp_path, monkeypatch
):
    loader = IncrementalWarehouseLoader(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(warehouse_load, "AD_COUNTS", "elsewhere")
        loader.apply({ADS: raw(*(make_ad(ad_id=ad_id) for ad_id in range(5)))}, day(1))
    loader.apply(
        {
            ADS: raw(
                make_ad(ad_id=9),
                *(make_ad(day="2-4-2026", ad_id=ad_id) for ad_id in range(4)),
            )
        },
        day(4),
    )
    warehouse = open_warehouse(spark, str(tmp_path))
    join_stats = JoinFigures.of(warehouse.ads, warehouse.daily_sales, BRAND_DAY_KEYS)
    assert len(join_stats.hot_keys) == 2
    assert_same_rows(
        map(dict.values, warehouse.sales_join.hot_keys),
        map(dict.values, join_stats.hot_keys),
    )


def test_surrogate_key_lookup_does_not_shuffle_names_or_ratios(
    spark, raw, tmp_path, as_if_large, with_large_months, written
):
    loader = IncrementalWarehouseLoader(spark, str(tmp_path))
    loader.apply({ADS: raw(EXAMPLE_ADS[0])}, day(1))
    loader.apply({ADS: raw(*EXAMPLE_ADS)}, day(4))
    shuffles = get_shuffled_columns(written["fact_campaign_performance"])
    join_shuffles = [
        columns for columns in shuffles if {"_salt", "spend_inr"} <= columns
    ]
    assert join_shuffles and not any(
        "campaign_name" in columns for columns in join_shuffles
    )
    assert not any("roas" in columns for columns in shuffles)
    expected_df = clean_campaigns(raw(*EXAMPLE_ADS)).withColumnRenamed(
        "date", "date_id"
    )
    assert_same_rows(
        open_warehouse(spark, str(tmp_path)).ads.select(*expected_df.columns),
        expected_df,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_new_versions_are_written_without_extra_shuffles(
    spark, raw, tmp_path, with_settings, with_large_months, written, broadcast_bytes
):
    with_settings({"spark.adtally.broadcastBytes": broadcast_bytes})
    first_ts, second_ts, third_ts = (
        datetime(2026, 1, day_of_month, 1, 2, 3, 456789) for day_of_month in (2, 3, 4)
    )
    ad_days = LatestAdDays(spark, str(tmp_path))
    ad_days.apply(
        raw(
            make_ad(ad_id=1, received=third_ts),
            make_ad(ad_id=1, spend="0", received=second_ts),
        )
    )
    ad_days.apply(
        raw(
            make_ad(ad_id=1, received=first_ts),
            make_ad(ad_id=2, received=third_ts),
            make_ad(ad_id=2, day="2-1-2026"),
        )
    )
    assert_same_rows(
        ad_days.read()
        .filter("date_id = '2026-01-01'")
        .select("ad_id", "spend_inr", "arrived_at", "versions"),
        [(1, 0.0, second_ts, 2), (2, 100.0, third_ts, 1)],
    )
    shuffles_after_cleaning = sum(
        "campaign_name" in columns
        for columns in get_shuffled_columns(written["received"])
    )
    assert shuffles_after_cleaning == (0 if broadcast_bytes else 1)


def test_batch_with_redelivered_rows_is_shuffled_only_to_deduplicate(
    spark, raw, tmp_path, with_settings, with_large_months, written
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    loader = IncrementalAdLoader(spark, str(tmp_path))
    rows = [make_ad(ad_id=i, day=f"{i}-1-2026") for i in range(1, 6)]
    loader.apply(raw(*rows[:2]), day(1))
    loader.apply(raw(*rows[1:]), day(4))
    assert len(get_shuffled_columns(written["inserted"])) == 1
    assert_same_rows(loader.read(), clean_campaigns(raw(*rows)))
