"""Tests for budget allocation, anomaly alerts and narrative summaries."""

import statistics

import pytest

from adtally.advice import alerts, budget, leaks
from adtally.advice.narratives import narrate_findings, summarize_alerts
from tests.comparing import assert_same_rows
from tests.exports import day, table

MARKETS_SCHEMA = (
    "brand string, region string, spend_inr double, conversion_value_inr double"
)


def test_budget_is_weighted_by_roas(worked_ads):
    assert_same_rows(
        budget.allocate_budget(worked_ads).drop("allocation_pct"),
        [
            ("Brand B", "Qatar", 3.0, 293_026, "weighted_by_roas"),
            ("Brand A", "India", 2.119, 206_974, "weighted_by_roas"),
            ("Brand A", "Canada", 0.0, 0, "negative_roi"),
        ],
    )


def test_allocation_breaks_remainder_ties_by_name_and_tolerates_negligible_loss(
    spark, as_if_large
):
    markets_df = table(
        spark,
        MARKETS_SCHEMA,
        [
            ("c", "R", 1, 1),
            ("b", "R", 1, 1),
            ("a", "R", 2000, 1999.01),
            ("d", "R", 2000, 1999),
        ],
    )
    allocation_df = budget.allocate_budget(markets_df, 10_000).select(
        "brand", "amount_inr"
    )
    assert_same_rows(allocation_df, [("a", 3334), ("b", 3333), ("c", 3333), ("d", 0)])


def test_allocates_nothing_when_all_markets_have_negative_roi(worked_ads):
    allocation_df = budget.allocate_budget(worked_ads, region="Canada")
    assert allocation_df.collect() == [
        ("Brand A", "Canada", 0.0, 0.0, 0, "none_eligible")
    ]


@pytest.mark.parametrize("amount", [9_999, 50_000_001, 10_000.5])
def test_rejects_invalid_budget(worked_ads, amount):
    with pytest.raises(ValueError, match="budget"):
        budget.allocate_budget(worked_ads, amount)


def test_every_budget_request_has_an_outcome(spark, worked_ads, as_if_large):
    request_rows = [
        (1, None, None),
        (2, 2**62, "Qatar"),
        (3, 10_000, "qatar"),
        (4, 10_000, ""),
        (5, 10_000, "Canada"),
        (6, 10_000, "Qatar"),
    ]
    requests_df = table(
        spark,
        "request_id bigint, budget_inr bigint, region_filter string",
        request_rows,
    )
    outcomes = [
        "invalid_budget",
        "invalid_budget",
        "no_history",
        "no_history",
        "none_eligible",
    ]
    assert_same_rows(
        budget.allocate_budget_requests(worked_ads, requests_df).drop(
            "brand", "region"
        ),
        [
            *(
                (request_id, outcome, None)
                for request_id, outcome in enumerate(outcomes, start=1)
            ),
            (6, "allocated", 10_000),
        ],
    )


@pytest.mark.parametrize(("large_value", "large_amount"), [(90, 7000.0), (89, 0.0)])
def test_excess_over_cap_is_redistributed_or_left_unallocated(
    spark, as_if_large, large_value, large_amount
):
    markets_df = table(
        spark,
        MARKETS_SCHEMA,
        [("tiny", "R", 1, 10), ("small", "R", 9, 18), ("large", "R", 90, large_value)],
    )
    allocation_df = budget.allocate_budget_capped(markets_df, 10_000).select(
        "brand", "amount_inr"
    )
    assert_same_rows(
        allocation_df, [("tiny", 300.0), ("small", 2700.0), ("large", large_amount)]
    )


def test_alert_filters_preserve_global_outlier_flags(worked_ads):
    alerts_df = alerts.anomaly_alerts(worked_ads, "cpc", brand="Brand B")
    assert alerts_df.select("rank_no", "campaign_name", "severity").collect() == [
        (1, "Mof", "red")
    ]
    assert alerts.anomaly_alerts(worked_ads, brand="Brand A").isEmpty()
    with pytest.raises(ValueError, match="kind"):
        alerts.anomaly_alerts(worked_ads, "both")


def test_outlier_clipping_stops_at_max_passes(spark):
    spends = {
        "tail": [1.0] * 30 + [10.0**power for power in range(1, 6)],
        "edge": [0.0] * 9 + [0.7],
        "flat": [0.1] * 7,
    }
    df = table(
        spark,
        "brand string, spend_inr double",
        [(brand, x) for brand in spends for x in spends[brand]],
    )

    def expected_stats(brand: str, num_removed: int) -> tuple:
        remaining = spends[brand][: len(spends[brand]) - num_removed]
        return (
            brand,
            num_removed,
            len(remaining),
            num_removed,
            statistics.fmean(remaining),
            statistics.pstdev(remaining),
            num_removed == 0,
        )

    expected = [
        expected_stats("tail", 3),
        expected_stats("edge", 0),
        expected_stats("flat", 0),
    ]
    assert_same_rows(leaks.repeated_outlier_clipping(df, most_passes=3), expected)


def test_narratives_include_alert_and_budget_figures(worked_ads):
    brand_a, brand_b = narrate_findings(worked_ads).orderBy("brand").collect()
    assert brand_a.alert_summary == "Brand A has no unusual spend or cost per click."
    assert (
        "INR 206,974.00" in brand_a.budget_reasoning
        and "nothing for 1 region" in brand_a.budget_reasoning
    )
    assert brand_b[:4] == ("Brand B", 1, 5000.0, 293_026)
    assert (
        "Look first at Mof, which spent INR 5,000.00 on 2026-02-02"
        in brand_b.alert_summary
    )


def test_daily_spend_is_scored_against_campaign_trailing_window(spark):
    spends = [(day(1, i), 90 + 20 * (i % 2)) for i in range(1, 9)] + [
        (day(1, 20), 130),
        (day(3), 9000),
    ]
    schema = "brand string, campaign_name string, date_id date, spend_inr double"
    anomalies_df = leaks.campaign_trailing_anomalies(
        table(spark, schema, [("B", "C", *spend) for spend in spends])
    )
    assert_same_rows(anomalies_df, [("B", "C", day(1, 20), 130.0, 8, 100.0, 3.0)])


def test_summarize_alerts_returns_single_row(worked_ads):
    (row,) = summarize_alerts(alerts.anomaly_alerts(worked_ads)).collect()
    assert row[:-1] == (1, 1, 1, 5000.0, "Brand B", "Qatar")
    assert (
        row.summary.count(". ") == 2 and "Mof of Brand B on 2026-02-02" in row.summary
    )
    no_alerts_df = summarize_alerts(alerts.anomaly_alerts(worked_ads, "cpc", "Brand A"))
    assert no_alerts_df.collect() == [
        (0, 0, 0, 0.0, None, None, "There are no alerts.")
    ]
