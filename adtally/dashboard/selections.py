"""Compute all measures for many filter selections without rescanning the facts for each one.

Facts are pre-aggregated into blocks of 1, 8, 64, ... days by brand and region, with an "all" rollup for each.
Any date range decomposes into a few blocks, so a selection is evaluated with an equi-join on the block keys. Cost
scales with facts plus selections rather than their product, and totals are never derived by subtracting larger ones.
"""

from datetime import date

from pyspark.sql import DataFrame

from adtally.dashboard.measures import (
    AD_SUMS,
    BASE_MEASURES,
    MOM_SPEND_CHANGE,
    STORE_SUMS,
    evaluate_measures,
    measure_columns,
)
from adtally.functions.arithmetic import ratio_or_zero, total, totals
from adtally.functions.calendar import (
    shift_end_to_previous_month,
    shift_start_to_previous_month,
)
from adtally.operators.frames import aggregate, explode_rows_sql
from adtally.operators.joins import lookup_join
from adtally.sources.scratch import pin

BLOCK_GROWTH_FACTOR = 8
SUM_MEASURES = (*AD_SUMS, *STORE_SUMS)
FILTER = ("date_from", "date_to", "brand", "region")
BLOCK_KEYS = ("brand", "region", "block_days", "block_no")

# Sentinel for "no filter". Real labels are prefixed so that even an empty label cannot collide with it.
ALL = "''"


def _label_key(label: str) -> str:
    return f"coalesce('=' || {label}, {ALL})"


def _block_lengths(num_days: int) -> list[int]:
    lengths = [1]
    while lengths[-1] * BLOCK_GROWTH_FACTOR <= num_days:
        lengths.append(lengths[-1] * BLOCK_GROWTH_FACTOR)
    return lengths


def _aggregate_blocks(
    daily_totals: DataFrame, min_date_sql: str, block_days_expr: str
) -> DataFrame:
    exploded = (
        daily_totals.selectExpr(
            "* EXCEPT (brand)", f"explode(array({_label_key('brand')}, {ALL})) AS brand"
        )
        .selectExpr(
            "* EXCEPT (region)",
            f"explode(array({_label_key('region')}, {ALL})) AS region",
        )
        .selectExpr("*", block_days_expr)
        .selectExpr(
            "*", f"datediff(date_id, {min_date_sql}) DIV block_days AS block_no"
        )
    )
    return aggregate(exploded, BLOCK_KEYS, *totals(*SUM_MEASURES))


def _split_ranges_into_blocks(ranges: DataFrame, block_days_expr: str) -> DataFrame:
    """Return one row per block that fits within the day range ``[start, stop)`` but whose parent block does not."""

    def range_expr(low: str, high: str) -> str:
        return f"if({low} < {high}, sequence({low}, {high} - 1), array())"

    return (
        ranges.filter("start < stop")
        .selectExpr("*", block_days_expr)
        .selectExpr(
            "*",
            "(start + block_days - 1) DIV block_days AS low",
            "stop DIV block_days AS high",
        )
        .selectExpr(
            "*", f"least(low + pmod(-low, {BLOCK_GROWTH_FACTOR}), high) AS parents_low"
        )
        .selectExpr(
            "*",
            f"greatest(high - high % {BLOCK_GROWTH_FACTOR}, parents_low) AS parents_high",
        )
        .selectExpr(
            "*",
            f"explode({range_expr('low', 'parents_low')} || {range_expr('parents_high', 'high')}) AS block_no",
        )
    )


def measures_by_selection(
    ads: DataFrame, sales: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute the seventeen measures for each row of ``selection_id, date_from, date_to, brand, region_name``.

    A null label means no filter, and a null date defaults to the calendar's bound. A reversed range selects nothing.
    """
    daily_totals = pin(
        evaluate_measures(ads, sales, SUM_MEASURES, ["date_id", "brand", "region"])
    )
    min_date, max_date = (
        day or date.min
        for day in daily_totals.selectExpr("min(date_id)", "max(date_id)").first()
    )
    min_date_sql = f"DATE '{min_date}'"
    num_days = (max_date - min_date).days + 1
    block_days_expr = (
        f"explode(array({', '.join(map(str, _block_lengths(num_days)))})) AS block_days"
    )

    filters = selections.selectExpr(
        "selection_id",
        f"coalesce(date_from, {min_date_sql}) AS date_from",
        f"coalesce(date_to, DATE '{max_date}') AS date_to",
        f"{_label_key('brand')} AS brand",
        f"{_label_key('region_name')} AS region",
    )
    filter_variants_expr = explode_rows_sql(
        ["reading", "region", "first", "last"],
        [
            ["'selected'", "region", "date_from", "date_to"],
            ["'all_regions'", ALL, "date_from", "date_to"],
            [
                "'month_before'",
                "region",
                shift_start_to_previous_month("date_from"),
                shift_end_to_previous_month("date_to"),
            ],
        ],
    )
    ranges = (
        filters.filter("date_from <= date_to")
        .selectExpr(*FILTER)
        .distinct()
        .selectExpr(
            f"struct({', '.join(FILTER)}) AS setting", "brand", filter_variants_expr
        )
        .selectExpr(
            "*",
            f"greatest(datediff(first, {min_date_sql}), 0) AS start",
            f"least(datediff(last, {min_date_sql}) + 1, {num_days}) AS stop",
        )
    )
    # Force a sort-merge join: Spark's size estimates ignore the fan-out to dozens of blocks per selection,
    # so it would otherwise broadcast them all.
    blocks = _aggregate_blocks(daily_totals, min_date_sql, block_days_expr).hint(
        "merge"
    )
    filter_totals = aggregate(
        _split_ranges_into_blocks(ranges, block_days_expr).join(
            blocks, list(BLOCK_KEYS)
        ),
        [f"setting.{column} AS {column}" for column in FILTER],
        *(
            f"""{total(name, where="reading = 'selected'")} AS {name}"""
            for name in SUM_MEASURES
        ),
        f"""{total("total_spend", where="reading = 'all_regions'")} AS all_regions_spend""",
        f"""{total("total_spend", where="reading = 'month_before'")} AS previous_month_spend""",
    )
    return lookup_join(
        filters, pin(filter_totals), FILTER, "left", spread_by=["selection_id"]
    ).selectExpr(
        "selection_id",
        *measure_columns(BASE_MEASURES),
        f"{ratio_or_zero('total_spend', 'all_regions_spend')} AS spend_share",
        "previous_month_spend",
        f"{MOM_SPEND_CHANGE} AS mom_spend_change",
    )
