"""Tests that compare estimates with exact values and predictions with holdout data."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from adtally.crosscheck import build_standalone_sql
from adtally.models import forecast, purchases, queries, regressions, segments, sketches
from adtally.operators.frames import union_all
from adtally.sources.scratch import stage
from adtally.warehouse.rows import read_ads, read_sales
from tests.comparing import assert_same_rows, connect_duckdb
from tests.exports import day, table


@pytest.fixture(scope="module")
def ads(spark, medium_dir):
    return stage(read_ads(spark, medium_dir))


@pytest.fixture(scope="module")
def sales(spark, medium_dir):
    return stage(read_sales(spark, medium_dir))


def test_approx_distinct_counts_are_within_five_percent(spark, medium_dir):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(medium_dir)
        .sql(build_standalone_sql("exact_distinct_counts"))
        .fetchall()
    }
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_counts(spark, medium_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimates[group] == pytest.approx(counts, rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_error(ads):
    values = defaultdict(list)
    for row in ads.collect():
        for metric in ("spend_inr", "cpc_inr"):
            if row[metric] > 0:
                values[row.month_start, row.region, metric].append(row[metric])
    quantile_rows = sketches.approx_cost_quantiles(ads).collect()
    assert {row[:3]: row.value_count for row in quantile_rows} == {
        group: len(members) for group, members in values.items()
    }
    for row in quantile_rows:
        ranked = list(enumerate(sorted(values[row[:3]]), start=1))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            rank_error = min(
                abs(rank - quantile * len(ranked))
                for rank, value in ranked
                if value == estimate
            )
            assert rank_error <= 0.005 * len(ranked) + 1


def test_organic_baseline_handles_constant_spend_and_constant_sales(spark):
    days = [day(1, day_of_month) for day_of_month in (1, 2, 3)]
    spend_rows = [("steady", date, 0.1) for date in days] + [
        ("flat sales", days[0], 4),
        ("one feed", days[0], 1),
    ]
    sales_rows = [
        (brand, date, 0.7) for brand in ("steady", "flat sales") for date in days
    ]
    baseline_df = regressions.fit_organic_revenue_baseline(
        table(spark, "brand string, date_id date, spend_inr double", spend_rows),
        table(spark, "brand string, date_id date, total_sales_inr double", sales_rows),
    )
    assert_same_rows(baseline_df, [("flat sales", 3, 0.7, 0.0, None)])


def with_changed_last_days(df, column: str, days: int):
    max_date = df.selectExpr("max(date_id)").first()[0]
    perturbed_expr = f"if(datediff(DATE '{max_date}', date_id) < {days}, 7 * {column} + 1, {column}) AS {column}"
    return df.selectExpr(f"* EXCEPT ({column})", perturbed_expr)


def test_forecast_beats_seasonal_naive_baseline_without_holdout_leakage(sales):
    backtest_df = forecast.backtest_store_revenue(sales)
    backtest_pdf = backtest_df.toPandas()

    def total_rmse(prediction: pd.Series | int) -> float:
        return np.sqrt(
            ((prediction - backtest_pdf.actual_inr) ** 2)
            .groupby(backtest_pdf.brand)
            .mean()
        ).sum()

    assert (backtest_pdf.forecast_inr >= 0).all()
    assert total_rmse(backtest_pdf.forecast_inr) <= min(
        0.85 * total_rmse(backtest_pdf.naive_inr), total_rmse(0)
    )
    perturbed_df = forecast.backtest_store_revenue(
        with_changed_last_days(sales, "total_sales_inr", 14)
    )
    assert_same_rows(perturbed_df.drop("actual_inr"), backtest_df.drop("actual_inr"))


def test_backtest_reports_actual_holdout_revenue(sales, medium_dir):
    expected = (
        connect_duckdb(medium_dir)
        .sql(build_standalone_sql("held_out_revenue"))
        .fetchall()
    )
    assert_same_rows(
        forecast.backtest_store_revenue(sales).drop("forecast_inr"), expected
    )


def test_outlook_captures_weekly_seasonality(spark):
    sales = spark.sql(
        "SELECT 'B' AS brand, explode(sequence(DATE '2025-01-06', DATE '2026-01-04')) AS date_id"
    )
    outlook_df = forecast.store_revenue_outlook(
        sales.selectExpr("*", "if(weekday(date_id) < 5, 10d, 30d) AS total_sales_inr")
    )
    expected = {
        day(1, 5 + offset): 10 if offset % 7 < 5 else 30 for offset in range(14)
    }
    assert {
        row.date_id: row.forecast_inr for row in outlook_df.collect()
    } == pytest.approx(expected, rel=0.02)


def test_outlook_is_robust_to_single_day_outlier(spark):
    sales = spark.sql(
        "SELECT 'B' AS brand, explode(sequence(DATE '2025-01-06', DATE '2026-01-04')) AS date_id"
    )
    spiked_df = sales.selectExpr(
        "*", "if(date_id = '2025-11-28', 1e6, 10d) AS total_sales_inr"
    )
    assert all(
        9 < row.forecast_inr < 11
        for row in forecast.store_revenue_outlook(spiked_df).collect()
    )
    outlier_only_df = spiked_df.where("total_sales_inr > 10")
    assert all(
        row.forecast_inr == 0
        for row in forecast.store_revenue_outlook(outlier_only_df).collect()
    )


def test_predicted_purchases_beat_both_baselines_without_holdout_leakage(
    ads, medium_dir
):
    examples = connect_duckdb(medium_dir).sql(build_standalone_sql("purchase_examples"))
    predictions_df = purchases.predict_purchases(ads)
    assert_same_rows(
        predictions_df.drop("predicted_purchases"),
        [row[:-1] for row in examples.filter("held_out").fetchall()],
    )

    train_pdf = examples.filter("NOT held_out").df()
    test_pdf = predictions_df.toPandas()
    baselines = [
        train_pdf.purchases.mean(),
        test_pdf.clicks * train_pdf.purchases.sum() / train_pdf.clicks.sum(),
    ]
    baseline_mse = min(
        ((prediction - test_pdf.purchases) ** 2).mean() for prediction in baselines
    )
    assert (
        (test_pdf.predicted_purchases - test_pdf.purchases) ** 2
    ).mean() <= 0.8 * baseline_mse
    perturbed_df = purchases.predict_purchases(
        with_changed_last_days(ads, "purchases", 28)
    )
    assert_same_rows(perturbed_df.drop("purchases"), predictions_df.drop("purchases"))


def test_predictions_are_zero_without_training_data(worked_ads):
    predictions_df = purchases.predict_purchases(worked_ads, held_out_days=999)
    assert {row.predicted_purchases for row in predictions_df.collect()} == {0}


def test_flags_campaigns_with_sudden_drop_or_no_conversions(spark, ads):
    max_date = ads.selectExpr("max(date_id)").first()[0]
    synthetic_df = spark.range(120).selectExpr(
        "id", "explode(array('Drops', 'Never', 'Steady', 'Unknown')) AS campaign_name"
    )
    synthetic_df = synthetic_df.selectExpr(
        f"DATE '{max_date}' - int(id) AS date_id",
        "'Quorvexa Living' AS brand",
        "campaign_name",
        "'Active' AS status",
        "'India' AS region",
        "100d AS clicks",
        "if(campaign_name = 'Steady' OR campaign_name = 'Drops' AND (id > 27 OR id % 14 = 0), 6d, 0d) AS purchases",
        "0 AS metric_recalc_flag",
    )
    scored_df = purchases.find_underperforming_campaigns(union_all([ads, synthetic_df]))
    flagged = {
        row.campaign_name for row in scored_df.collect() if row.is_underperforming
    }
    assert (
        0.7
        < scored_df.where("campaign_name <> 'Drops'")
        .selectExpr("stddev(shortfall_z)")
        .first()[0]
        < 1.15
    )
    assert (
        {"Drops", "Never"} <= flagged
        and not {"Steady", "Unknown"} & flagged
        and len(flagged) <= 4
    )


def test_response_curve_recovers_square_root_returns(spark):
    weekly_rows = [
        ("B", day(month, 5), 0, 100 * month**2, 300 * month) for month in range(1, 9)
    ] + [("B", day(9), 1, 5, 0)]
    schema = "brand string, date_id date, metric_recalc_flag int, spend_inr double, conversion_value_inr double"
    expected = ("B", 8, float(np.log(30)), 0.5, 2550.0, 15 / 2550**0.5)
    assert_same_rows(
        regressions.fit_spend_response_curves(table(spark, schema, weekly_rows)),
        [expected],
    )


def test_segments_have_low_inertia_and_converge(ads):
    segments_pdf = segments.segment_campaigns(ads).toPandas()
    log_features = np.log1p(segments_pdf[list(segments.FEATURES)].to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [points[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[segments_pdf.segment]) ** 2).sum() <= 0.45 * (
        points**2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == segments_pdf.segment
    ).mean() >= 0.95


def test_fewer_campaigns_than_segments(worked_ads):
    assert (
        segments.segment_campaigns(worked_ads).select("segment").distinct().count() == 2
    )
