"""Tests for cell parsers, exact arithmetic and calendar functions. The malformed values are synthetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.functions import arithmetic, cells
from adtally.functions.calendar import (
    CALENDAR_FIELDS,
    calendar_columns,
    shift_end_to_previous_month,
)
from tests.exports import table

FEW_LARGE_EXAMPLES = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def read(spark, parser, texts) -> dict:
    return dict(
        table(spark, "cell string", [[text] for text in texts])
        .selectExpr("cell", parser("cell"))
        .collect()
    )


def test_normalizes_labels(spark):
    expected = {
        "tof_sale-2x promo": "Tof_Sale-2X Promo",
        "o'neil UAE": "O'Neil Uae",
        "\u00a0\tSOIRÉE  d'été\u3000": "Soirée  D'Été",
        "новинка\nРАЗ": "Новинка\nРаз",
        "त्योहारsale🔥now": "त्योहारSale🔥Now",
        "Brand A\n": "Brand A",
        " #N/A": "#N/A",
        "Nancy": "Nancy",
        "Décor & Co 9b": "Décor & Co 9B",
        "McKay 2 ": "Mckay 2",
    }
    missing_values = [
        None,
        "",
        " \u00a0",
        "#N/A",
        "-nan",
        " n/a ",
        "NAN",
        "nOnE",
        "Null",
        "Na",
        "unknown",
    ]
    expected |= dict.fromkeys(missing_values, "Unknown")
    assert read(spark, cells.label, expected) == expected


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.text("abXY éÉßǆİд中🔥_-'2\t\n\u00a0", max_size=12), min_size=60, max_size=60
    )
)
def test_labels_match_python_title_case(spark, texts):
    assert read(spark, cells.label, texts) == {
        text: text.strip().title() or "Unknown" for text in texts
    }


def test_parses_numbers(spark):
    expected = {
        "5": 5,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "-1.2E+03": -1200,
        "\u00a0 7\t": 7,
        "1e308": 1e308,
        "-0": 0,
    }
    invalid_values = [
        None,
        "",
        " ",
        "NAN",
        "inf",
        "1e999",
        "9" * 400,
        "1,000",
        "7d",
        "7f",
        "0x1A",
        "₹12",
        "1.2.3",
        ".",
        "-",
        "٣",
    ]
    expected |= dict.fromkeys(invalid_values)
    assert read(spark, cells.number, expected) == expected


def test_negative_zero_needs_no_repair(spark):
    expected = {"-0": False, "-0.00": False, "0": False, "-0.01": True, "x": True}
    assert (
        read(spark, lambda cell: cells.needs_repair(cells.number(cell)), expected)
        == expected
    )


def test_parses_day_first_dates(spark):
    expected = {
        "5-1-2026": date(2026, 1, 5),
        " 29-02-2024\u00a0": date(2024, 2, 29),
        "1-1-0001": date(1, 1, 1),
    }
    invalid_values = [
        None,
        "NAN",
        "29-02-2026",
        "01-13-2026",
        "1-1-0000",
        "2026-01-05",
        "05/01/2026",
        "5-1-26",
        "5-1-2026 9:00",
    ]
    expected |= dict.fromkeys(invalid_values)
    assert read(spark, cells.day_first_date, expected) == expected


def test_fallback_date_formats_are_tried_in_order(spark):
    expected = {
        "5-1-2026": date(2026, 1, 5),
        " 2026-01-06": date(2026, 1, 6),
        "7/1/2026": date(2026, 1, 7),
        "x": None,
    }
    assert (
        read(
            spark,
            lambda cell: cells.day_first_date(cell, ["yyyy-MM-dd", "d/M/yyyy"]),
            expected,
        )
        == expected
    )


def test_normalizes_order_ids(spark):
    expected = {
        "1001.0": "1001",
        "0012.9": "12",
        "-12.9": "-12",
        "-0.5": "0",
        "0e999": "0",
        " 9007199254740993.0 ": "9007199254740993",
        "+12." + "9" * 40: "12",
        "4.10000012E+12": "4100000120000",
        "12345e-2": "123",
        "9223372036854775807": "9223372036854775807",
        "9223372036854775808.0": "9223372036854775808.0",
        "1e99999999999": "1e99999999999",
        " #web-3Ba9\t": "#web-3Ba9",
        ".": ".",
    } | dict.fromkeys([None, "NAN", " none ", "UNKNOWN", "#N/A"], "Unknown")
    assert read(spark, cells.order_id, expected) == expected


def test_totals_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(10**9)) / 10**4 for _ in range(2000)]
    df = table(spark, "amount double", [[float(amount)] for amount in amounts])
    sums = {
        df.repartition(num_partitions).selectExpr(arithmetic.total("amount")).first()[0]
        for num_partitions in (1, 7)
    }
    assert sums == {float(sum(amounts))}


def test_large_totals_are_deterministic_regardless_of_partitioning(spark):
    def compute_total(num_partitions: int) -> float:
        df = spark.range(0, 200_000, 1, num_partitions).selectExpr(
            "id * 7919 * 104729 % 99999999977 / 100 AS amount"
        )
        return df.selectExpr(arithmetic.total("amount")).first()[0]

    (actual,) = {compute_total(num_partitions) for num_partitions in (1, 3, 8, 31)}
    assert actual == pytest.approx(
        sum(n * 7919 * 104729 % 99999999977 for n in range(200_000)) / 100, rel=4e-16
    )
    assert actual > 1e13


def test_totals_handle_extreme_magnitudes(spark):
    for amount in (1.5e-9, 3e200):
        df = table(spark, "amount double", [[amount], [amount]])
        assert math.isclose(
            df.selectExpr(arithmetic.total("amount")).first()[0], 2 * amount
        )


def test_ratios_round_half_away_from_zero(spark):
    pairs = [
        (Decimal(thousandths) / 1000 * denominator, denominator)
        for thousandths in range(-995, 9000, 10)
        for denominator in map(Decimal, ("0.2", "38"))
    ]
    df = table(
        spark,
        "top double, base double",
        [(float(numerator), float(denominator)) for numerator, denominator in pairs],
    )
    actual = [
        row[0]
        for row in df.selectExpr(
            f"round({arithmetic.ratio('top', 'base')}, 2)"
        ).collect()
    ]
    assert actual == [
        float((numerator / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for numerator, denominator in pairs
    ]


def test_calendar_fields_match_python(spark):
    dates_df = spark.sql(
        "SELECT explode(sequence(DATE '2016-01-01', DATE '2030-12-31')) AS date_id"
    )
    for day, *fields in dates_df.selectExpr(
        "date_id", *calendar_columns(*CALENDAR_FIELDS)
    ).collect():
        assert fields == [
            int(f"{day:%w}"),
            int(f"{day:%W}"),
            day.month,
            f"{day:%B}",
            (day.month + 2) // 3,
            day.year,
        ]


def test_shift_to_previous_month_preserves_month_end(spark):
    expected = {
        "2026-02-28": date(2026, 1, 31),
        "2026-03-30": date(2026, 2, 28),
        "2026-03-15": date(2026, 2, 15),
    }
    assert (
        read(spark, lambda cell: shift_end_to_previous_month(f"date({cell})"), expected)
        == expected
    )
