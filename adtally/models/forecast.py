"""Forecast daily store revenue as a brand's recency-weighted level times its weekday seasonality.

Most brands' daily sales are too sparse to estimate seasonality alone, so each brand's estimate is shrunk toward
the global one, more strongly the fewer days it has sales on. Spikes are capped at a multiple of the brand's
typical high daily revenue, since a single outlier would otherwise inflate the forecast for months.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from adtally.functions.arithmetic import total
from adtally.functions.calendar import date_literal
from adtally.operators.frames import aggregate
from adtally.sources.scratch import pin

HORIZON_DAYS = 14
HALF_LIFE_DAYS = 56
SEASONALITY_PRIOR_DAYS = 700
SPIKE_MULTIPLE = 3
WEEKDAYS = range(7)


def _aggregate_daily_revenue(sales: DataFrame) -> tuple[DataFrame, date]:
    daily_revenue = pin(
        aggregate(sales, ["brand", "date_id"], f"{total('total_sales_inr')} AS revenue")
    )
    return (
        daily_revenue,
        daily_revenue.selectExpr("coalesce(max(date_id), DATE '1970-01-01')").first()[
            0
        ],
    )


def _cap_spikes(daily_revenue: DataFrame) -> DataFrame:
    window = "OVER (PARTITION BY brand ORDER BY revenue DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    # With few days, the percentile is the spike itself, so also bound it by the second-highest daily revenue.
    cap_base = f"least(percentile_approx(revenue, 0.9) {window}, coalesce(nth_value(revenue, 2) {window}, 0d))"
    return daily_revenue.selectExpr(
        "brand", "date_id", f"least(revenue, {SPIKE_MULTIPLE} * {cap_base}) AS revenue"
    )


def _compute_global_seasonality(daily_totals: DataFrame) -> list[float]:
    """Return each weekday's seasonal index: its mean revenue across all brands relative to an average day."""
    means = daily_totals.selectExpr(
        *(f"avg(revenue) FILTER (WHERE weekday = {day})" for day in WEEKDAYS)
    ).first()
    observed = [mean for mean in means if mean is not None]
    return [
        (
            mean * len(observed) / sum(observed)
            if mean is not None and sum(observed)
            else 1.0
        )
        for mean in means
    ]


def _forecast(daily_revenue: DataFrame, cutoff_date: date, horizon: int) -> DataFrame:
    """Compute ``forecast_inr`` for the ``horizon`` days after ``cutoff_date``, using only data up to that date."""
    origin = date_literal(cutoff_date)
    recency_weight = f"pow(0.5, datediff({origin}, date_id) / {HALF_LIFE_DAYS})"
    capped = _cap_spikes(daily_revenue.filter(f"date_id <= {origin}"))
    training = pin(
        capped.selectExpr(
            "*", "weekday(date_id) AS weekday", f"{recency_weight} AS recency"
        )
    )
    daily_totals = aggregate(
        training, ["date_id", "weekday", "recency"], "sum(revenue) AS revenue"
    )
    global_seasonality = _compute_global_seasonality(daily_totals)

    # A brand's level averages over the days since its first sale, excluding days missing from the entire feed.
    # This table has one row per calendar day regardless of data volume, so the unpartitioned window is safe.
    exposure = daily_totals.selectExpr(
        "date_id AS first_date", "sum(recency) OVER (ORDER BY date_id DESC) AS exposure"
    )
    brand_weight = f"count(*) / (count(*) + {SEASONALITY_PRIOR_DAYS})"
    seasonality = ", ".join(
        f"""{brand_weight} * coalesce(try_divide(7 * sum(if(weekday = {day}, revenue, 0d)), sum(revenue)), 1d)
            + (1 - {brand_weight}) * {global_seasonality[day]!r}d"""
        for day in WEEKDAYS
    )
    brand_stats = aggregate(
        training,
        ["brand"],
        "min(date_id) AS first_date",
        "sum(recency * revenue) AS weighted",
        f"array({seasonality}) AS pattern",
    )
    level = "coalesce(try_divide(weighted, exposure), 0d)"
    return (
        brand_stats.join(broadcast(exposure), "first_date")
        .selectExpr(
            "*",
            f"explode(sequence(date_add({origin}, 1), date_add({origin}, {horizon}))) AS date_id",
        )
        .selectExpr(
            "brand", "date_id", f"{level} * pattern[weekday(date_id)] AS forecast_inr"
        )
    )


def store_revenue_outlook(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast each brand's gross sales for the ``horizon`` days after the latest date."""
    return _forecast(*_aggregate_daily_revenue(sales), horizon)


def backtest_store_revenue(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days from earlier data, alongside actual sales and a seasonal naive baseline.

    The baseline repeats the last week of training data.
    """
    daily_revenue, latest_date = _aggregate_daily_revenue(sales)
    cutoff_date = latest_date - timedelta(days=horizon)
    origin = date_literal(cutoff_date)
    recent_revenue = aggregate(
        daily_revenue.filter(f"date_id > date_sub({origin}, 7)"),
        ["brand"],
        "map_from_entries(collect_list(struct(date_id, revenue))) AS sold",
    )
    same_weekday = f"date_sub({origin}, pmod(datediff({origin}, date_id), 7))"
    return (
        _forecast(daily_revenue, cutoff_date, horizon)
        .join(recent_revenue, "brand", "left")
        .selectExpr(
            "brand",
            "date_id",
            "coalesce(sold[date_id], 0d) AS actual_inr",
            f"coalesce(sold[{same_weekday}], 0d) AS naive_inr",
            "forecast_inr",
        )
    )
