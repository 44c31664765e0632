"""Tests for views, predefined reports and dashboard measures against hand-calculated results."""

import random
from datetime import date, timedelta

import pytest

from adtally.dashboard.datasets import executive_kpis, region_matrix
from adtally.dashboard.measures import evaluate_measures, mom_spend_change
from adtally.dashboard.selections import measures_by_selection
from adtally.operators.filters import Slicers
from adtally.reports import audits, rankings, views
from adtally.sources.scratch import pin, stage
from adtally.warehouse.campaign_history import build_campaign_status_history
from adtally.warehouse.star import observed_dates
from tests.comparing import assert_same_rows, get_final_plan, get_shuffled_columns
from tests.exports import day, table

SELECTIONS_SCHEMA = "selection_id bigint, date_from date, date_to date, brand string, region_name string"


def test_revenue_fans_out_per_ad_row_unless_conformed(worked_ads, worked_sales):
    fanout_df = views.monthly_performance(
        worked_ads, views.sales_by_brand_day(worked_sales)
    ).filter("month = 1")
    assert_same_rows(
        fanout_df.select("region", "total_store_revenue_inr"),
        [("India", 1400.0), ("Canada", 700.0), ("Unknown", 0.0)],
    )
    conformed_df = views.monthly_performance_conformed(worked_ads, worked_sales).filter(
        "month = 1"
    )
    assert_same_rows(
        conformed_df.select("region", "store_revenue_inr"),
        [("India", 500.0), ("Canada", 200.0), ("Qatar", 100.0), ("Unknown", 0.0)],
    )
    assert_same_rows(
        audits.reconcile_revenue(worked_ads, worked_sales),
        [
            ("Brand A", day(1), 700.0, 2100.0, 1400.0, 0.0),
            ("Brand B", day(1), 100.0, 0.0, 0.0, 100.0),
        ],
    )


def test_division_by_zero_is_null_in_views_and_zero_in_measures(worked_ads):
    canada = Slicers(region="Canada")
    assert (
        views.kpi_rollup(canada.apply(worked_ads), ["quarter", "status"])
        .first()
        .agg_cpc_inr
        is None
    )
    assert evaluate_measures(
        worked_ads, None, ["cpc", "roi"], slicers=canada
    ).first() == (0.0, -1.0)
    assert evaluate_measures(
        worked_ads, None, ["cpc"], slicers=Slicers(region="Nowhere")
    ).first() == (None,)


def test_measure_rejects_grouping_column_missing_from_its_fact_table(
    worked_ads, worked_sales
):
    with pytest.raises(ValueError, match="status"):
        evaluate_measures(
            worked_ads, worked_sales, ["total_spend", "total_orders"], ["status"]
        )
    with pytest.raises(ValueError, match="sales_channel"):
        evaluate_measures(worked_ads, worked_sales, ["roas"], ["sales_channel"])


def test_brand_filters_both_feeds_and_ad_brand_filters_only_ads(
    worked_ads, worked_sales
):
    def get_totals(slicers: Slicers) -> tuple:
        return evaluate_measures(
            worked_ads,
            worked_sales,
            ["total_spend", "total_store_revenue"],
            (),
            slicers,
        ).first()

    assert get_totals(Slicers(brand="Brand B")) == (5000.0, 100.0)
    assert get_totals(Slicers(ad_brand="Brand B")) == (5000.0, 800.0)


def test_spend_share_denominator_ignores_only_region_slicer(worked_ads):
    regions_df = region_matrix(worked_ads, Slicers(brand="Brand A", region="Canada"))
    assert_same_rows(regions_df.select("region", "spend_share"), [("Canada", 40 / 250)])


def test_mom_spend_change_uses_previous_calendar_month(worked_ads, worked_sales):
    def get_mom_changes(**slicers) -> list:
        dates_df = observed_dates(worked_ads, worked_sales)
        return mom_spend_change(
            worked_ads, dates_df, slicers=Slicers(brand="Brand A", **slicers)
        ).collect()

    january = (day(1), 190.0, None, None)
    february = (day(2), None, 190.0, -1.0)
    march = (day(3), 60.0, None, None)
    assert_same_rows(get_mom_changes(), [january, february, march])
    assert_same_rows(get_mom_changes(date_from=day(2), date_to=day(2, 28)), [february])


def test_executive_kpis_compare_with_same_range_in_previous_month(
    worked_ads, worked_sales
):
    kpis_df = executive_kpis(worked_ads, worked_sales, Slicers(day(2), day(2, 28)))
    assert_same_rows(kpis_df, [(5000.0, None, 2.0, 3.0, 4810 / 190)])


def test_open_ended_range_uses_last_calendar_date_regardless_of_brand(
    worked_ads, worked_sales
):
    assert (
        executive_kpis(worked_ads, worked_sales, Slicers(brand="Brand B"))
        .first()
        .mom_spend_change
        == 0
    )


def test_audits_detect_grain_conflicts_and_coverage_gaps(worked_ads, worked_sales):
    assert_same_rows(
        audits.find_grain_conflicts(worked_ads, worked_sales),
        [
            ("ads", "Brand A", 4, 3, 1, 2),
            ("ads", "Brand B", 2, 2, 0, 1),
            ("store", "Brand A", 2, 2, 0, 1),
            ("store", "Brand B", 1, 1, 0, 1),
        ],
    )
    assert_same_rows(
        audits.find_feed_coverage_gaps(worked_ads, worked_sales),
        [
            ("ads", "Brand A", day(1, 2), day(3, 14), 72),
            ("ads", "Brand B", day(1, 6), day(2, 1), 27),
        ],
    )


def test_status_interval_ends_at_next_status_change(spark):
    statuses = [
        (1, "Active"),
        (2, "Paused"),
        (2, "Active"),
        (4, "Unknown"),
        (5, "Paused"),
        (8, "Paused"),
        (9, "Active"),
    ]
    rows = [
        ("B", "C", day(1, day_of_month), status) for day_of_month, status in statuses
    ]
    history_df = build_campaign_status_history(
        table(
            spark,
            "brand string, campaign_name string, date_id date, status string",
            rows,
        )
    )
    assert_same_rows(
        history_df.drop("brand", "campaign_name"),
        [
            ("Active", day(1), day(1, 5), 2),
            ("Paused", day(1, 5), day(1, 9), 2),
            ("Active", day(1, 9), None, 1),
        ],
    )


def test_relative_periods_anchor_on_latest_date_or_as_of_date(worked_ads):
    assert rankings.flagged_campaigns(worked_ads).collect() == []
    assert rankings.flagged_campaigns(worked_ads, as_of=day(2, 20)).collect() == [
        ("Mof", 1, 1, 1, 5000.0)
    ]
    assert rankings.lowest_roi_region(worked_ads, as_of=day(5)).collect() == [
        (2026, 1, "Canada", 40.0, -100.0, True)
    ]


def test_measures_by_selection_handles_edge_cases(
    spark, worked_ads, worked_sales, as_if_large
):
    cases = {
        (None, None, None, None): (5250.0, 800.0, 1.0, 5190.0),
        (None, None, "", None): (None, None, None, None),
        (day(2), day(2, 28), "Brand A", None): (None, None, None, 190.0),
        (day(3, 3), day(3, 2), None, None): (None, None, None, None),
        (date.min, date.max, "Brand B", "Unknown"): (0.0, None, 0.0, 0.0),
        (day(1, 3), day(1, 5), None, "Qatar"): (None, 100.0, None, None),
    }
    selections_df = table(
        spark,
        SELECTIONS_SCHEMA,
        [(i, *selection) for i, selection in enumerate([*cases] * 2)],
    )
    actual_df = measures_by_selection(worked_ads, worked_sales, selections_df)
    assert_same_rows(
        actual_df.select(
            "selection_id",
            "total_spend",
            "total_store_revenue",
            "spend_share",
            "previous_month_spend",
        ),
        [(i, *expected) for i, expected in enumerate([*cases.values()] * 2)],
    )


@pytest.mark.parametrize("days", [64, 600])
def test_date_blocks_cover_each_day_in_range_exactly_once(spark, worked_sales, days):
    constant_measures = (
        f"1d AS {measure}" for measure in views.AD_MEASURES if measure != "spend_inr"
    )
    ads = spark.range(days).selectExpr(
        f"date_add(DATE '{day(1)}', int(id)) AS date_id",
        "'B' AS brand",
        "'R' AS region",
        "pow(id, 2) AS spend_inr",
        *constant_measures,
    )
    rng = random.Random(days)
    ranges = [
        (0, days - 1),
        *(sorted(rng.choices(range(days), k=2)) for _ in range(300)),
    ]
    selections = [
        (n, day(1) + timedelta(start), day(1) + timedelta(end), None, None)
        for n, (start, end) in enumerate(ranges)
    ]
    actual_df = measures_by_selection(
        ads, worked_sales, table(spark, SELECTIONS_SCHEMA, selections)
    )
    expected = [
        (n, float(sum(x * x for x in range(start, end + 1))))
        for n, (start, end) in enumerate(ranges)
    ]
    assert_same_rows(actual_df.select("selection_id", "total_spend"), expected)


def test_selection_date_blocks_are_never_broadcast(
    spark, worked_ads, worked_sales, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "adtally.dashboard.selections.pin",
        lambda df: plans.append(get_final_plan(df)) or pin(df),
    )
    selections_df = stage(
        table(spark, SELECTIONS_SCHEMA, [(1, day(1), day(1, 31), "Brand A", None)])
    )
    assert (
        measures_by_selection(worked_ads, worked_sales, selections_df)
        .first()
        .total_spend
        == 190
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_daily_detail_shuffles_ad_rows_only_for_store_columns(
    worked_ads, worked_sales, as_if_large
):
    detail_df = views.daily_detail(
        worked_ads, pin(views.sales_by_brand_day(worked_sales))
    )
    assert (
        get_shuffled_columns(
            detail_df.select("campaign_name", "spend_inr").filter("spend_inr > 50")
        )
        == []
    )
    assert (
        len(get_shuffled_columns(detail_df.groupBy("campaign_status").sum("spend_inr")))
        == 1
    )
    assert detail_df.selectExpr("count(*)", "sum(store_sales_inr)").first() == (6, 2100)
