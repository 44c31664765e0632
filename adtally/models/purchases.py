"""Predict a campaign's daily purchases as its clicks times a fitted conversion rate.

The rate is the global rate times one factor each for region, brand and campaign. Each factor is the ratio of observed
purchases to those expected from the preceding levels, with a prior added to both (a gamma-Poisson estimate), which
shrinks a campaign with little history toward its brand. Fitting a level takes one aggregation at any cardinality.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from adtally.functions.arithmetic import totals
from adtally.functions.calendar import date_literal
from adtally.functions.cells import UNKNOWN
from adtally.operators.frames import aggregate
from adtally.operators.joins import lookup_join
from adtally.sources.scratch import pin, stage
from adtally.warehouse.star import CAMPAIGN_LABELS

HOLDOUT_DAYS = 28
PRIOR_PURCHASES = 20
LEVELS = ("region", "brand", "campaign_name")
EXAMPLE_KEYS = ("date_id", *CAMPAIGN_LABELS)
Z_SCORE_BASELINES = {
    "shortfall_z": "predicted_purchases",
    "peer_shortfall_z": "peer_purchases",
}
NORMAL_MAD = 0.6745
MIN_DISPERSION = 0.01


def _apply_factor(df: DataFrame, level: str, factors: DataFrame) -> DataFrame:
    joined = lookup_join(df, factors, [level], "left")
    return joined.selectExpr(
        "* EXCEPT (expected, factor)", "expected * coalesce(factor, 1d) AS expected"
    )


def _aggregate_campaign_days(ads: DataFrame) -> tuple[DataFrame, date]:
    """Return clicks and purchases by campaign and day, along with the latest date.

    Repaired rows are excluded because their zeros are imputed, not observed.
    """
    daily = stage(
        aggregate(
            ads, [*EXAMPLE_KEYS, "metric_recalc_flag"], *totals("clicks", "purchases")
        )
    )
    return (
        daily.filter("metric_recalc_flag = 0"),
        daily.selectExpr("coalesce(max(date_id), DATE '1970-01-01')").first()[0],
    )


def _predict_after(daily: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit on data up to ``cutoff_date`` and predict the later days.

    ``expected`` is the full prediction; ``peers_expected`` omits the campaign factor.
    """
    is_holdout = f"date_id > {date_literal(cutoff_date)}"
    training = pin(
        aggregate(
            daily.filter(f"NOT {is_holdout}"), LEVELS, *totals("clicks", "purchases")
        )
    )
    global_rate = training.selectExpr(
        "coalesce(try_divide(sum(purchases), sum(clicks)), 0d)"
    ).first()[0]
    expected = f"clicks * {global_rate!r}d AS expected"
    training = training.selectExpr("*", expected)
    holdout = daily.filter(is_holdout).selectExpr("*", expected)
    factor = f"(sum(purchases) + {PRIOR_PURCHASES}) / (sum(expected) + {PRIOR_PURCHASES}) AS factor"
    for level in LEVELS:
        factors = pin(aggregate(training, [level], factor))
        holdout = _apply_factor(
            holdout.withColumn("peers_expected", holdout.expected), level, factors
        )
        if level != LEVELS[-1]:
            training = _apply_factor(training, level, factors)
    return holdout


def predict_purchases(ads: DataFrame, held_out_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Predict each campaign's daily purchases in the holdout period from earlier data, excluding repaired rows."""
    daily, latest_date = _aggregate_campaign_days(ads)
    predictions = _predict_after(daily, latest_date - timedelta(held_out_days))
    return predictions.selectExpr(
        *EXAMPLE_KEYS, "clicks", "purchases", "expected AS predicted_purchases"
    )


def _aggregate_campaign_predictions(
    daily: DataFrame, end_date: date, held_out_days: int
) -> DataFrame:
    predictions = _predict_after(
        daily.filter(daily.date_id <= end_date), end_date - timedelta(held_out_days)
    )
    return aggregate(
        predictions.filter(f"'{UNKNOWN}' NOT IN (brand, campaign_name)"),
        ["brand", "campaign_name"],
        *totals("clicks", "purchases"),
        "sum(expected) AS predicted_purchases",
        "sum(peers_expected) AS peer_purchases",
    )


def _deviance_residual_sql(expected: str, dispersion: float) -> str:
    """Build SQL for the negative binomial deviance residual, signed so that a shortfall is positive.

    ``dispersion`` is the relative uncertainty of the mean.
    """
    shape = f"{max(dispersion, MIN_DISPERSION) ** -2!r}d"
    observed_term = f"coalesce(purchases * ln(try_divide(purchases, {expected})), 0)"
    deviance = f"2 * ({observed_term} - (purchases + {shape}) * ln((purchases + {shape}) / ({expected} + {shape})))"
    return f"sign({expected} - purchases) * sqrt(greatest({deviance}, 0))"


def find_underperforming_campaigns(
    ads: DataFrame, threshold: float = 3.0, held_out_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Score each named campaign's holdout period, setting ``is_underperforming`` if a z-score exceeds ``threshold``.

    ``shortfall_z`` compares against ``predicted_purchases``. ``peer_shortfall_z`` compares against ``peer_purchases``,
    which uses the brand and region rate, so a campaign that has never converted can still be flagged. Both account
    for sampling noise and for the same baseline's errors on high-volume campaigns in the previous period.
    """
    daily, latest_date = _aggregate_campaign_days(ads)
    log_error = "abs(ln(({0} + 0.5) / (purchases + 0.5)))"
    dispersion_sql = f"approx_percentile({log_error}, 0.5) FILTER (WHERE {{0}} >= {PRIOR_PURCHASES}) / {NORMAL_MAD}"
    previous = _aggregate_campaign_predictions(
        daily, latest_date - timedelta(held_out_days), held_out_days
    )
    dispersions = (
        previous.selectExpr(*map(dispersion_sql.format, Z_SCORE_BASELINES.values()))
        .toDF(*Z_SCORE_BASELINES)
        .first()
    )
    scores = (
        f"{_deviance_residual_sql(expected, dispersions[name] or 0)} AS {name}"
        for name, expected in Z_SCORE_BASELINES.items()
    )
    scored = _aggregate_campaign_predictions(
        daily, latest_date, held_out_days
    ).selectExpr("*", *scores)
    return scored.selectExpr(
        "*",
        f"greatest({', '.join(Z_SCORE_BASELINES)}) > {threshold} AS is_underperforming",
    )
