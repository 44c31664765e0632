"""Helpers for splitting raw history into batches and finding the stored rows that a batch can affect."""

from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import DataFrame

from adtally.cleaning.copies import ROW_KEY, with_row_key
from adtally.cleaning.rows import parse_rows
from adtally.functions.calendar import date_literal
from adtally.operators.joins import broadcast_if_small
from adtally.operators.months import MonthSizes, repartition_small_months, month_sizes
from adtally.sources.batch_log import Batch
from adtally.sources.feeds import RECEIVED_AT, Feed
from adtally.sources.scratch import pin, stage


def split_into_calendar_batches(
    raw: DataFrame, months: int
) -> Iterator[tuple[date, DataFrame]]:
    """Split rows by arrival time into calendar periods, such as quarters. Yield ``(start date, rows)`` oldest first."""
    start_expr = f"add_months(trunc(date({RECEIVED_AT}), 'year'), int((month({RECEIVED_AT}) - 1) DIV {months} * {months}))"
    for (start_date,) in sorted(raw.selectExpr(start_expr).distinct().collect()):
        start_sql = date_literal(start_date)
        yield start_date, raw.filter(
            f"{RECEIVED_AT} >= {start_sql} AND {RECEIVED_AT} < add_months({start_sql}, {months})"
        )


def month_predicate(months: Collection[date]) -> str:
    return (
        f"month_start IN ({', '.join(map(date_literal, months))})"
        if months
        else "false"
    )


def stage_by_day(cleaned: DataFrame) -> DataFrame:
    """Stage a batch so it is cleaned only once per load. Sorting by date enables data skipping for late-row lookups."""
    return stage(cleaned.sortWithinPartitions("date_id"))


def parse_dated_rows(df: DataFrame, feed: Feed, *keep: str) -> DataFrame:
    """Return parsed rows with row keys and a non-null ``date_id``. Duplicates are retained, so no shuffle is needed.

    ``df`` holds either raw rows or cleaned rows with row keys. Cleaned rows are returned unchanged.
    """
    if {"date_id", *ROW_KEY} <= set(df.columns):
        return df
    parsed = parse_rows(with_row_key(df), feed, [*ROW_KEY, *keep])
    # Use explode instead of a projection so that predicate pushdown doesn't parse the date a second time.
    return parsed.selectExpr(
        "* EXCEPT (date)", "explode(array(date)) AS date_id"
    ).filter("date_id IS NOT NULL")


def count_rows_by_month(df: DataFrame, feed: Feed) -> MonthSizes:
    """Count a batch's raw or cleaned rows by report month.

    Duplicates and restatements share the original's report date, so a load only reads these month partitions.
    """
    return month_sizes(
        parse_dated_rows(df, feed).selectExpr("trunc(date_id, 'month') AS month_start")
    )


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct non-null ``date_id`` values. The result is bounded by the number of calendar days."""
    return [day for (day,) in df.select("date_id").distinct().collect() if day]


def filter_to_matching_days(
    df: DataFrame, reference: DataFrame | Collection[date]
) -> DataFrame:
    """Keep rows whose ``date_id`` is in ``reference`` (a DataFrame or dates), using a pushed-down predicate."""
    days = (
        collect_distinct_days(reference)
        if isinstance(reference, DataFrame)
        else reference
    )
    column, values = "date_id", [date_literal(day) for day in days]
    if any(day.year == 1582 for day in days):
        # Pushed-down dates use the hybrid Julian calendar, which skips ten days in 1582. Compare epoch days instead.
        column, values = f"unix_date({column})", [
            f"unix_date({value})" for value in values
        ]
    return df.filter(f"{column} IN ({', '.join(values)})" if values else "false")


def find_redelivered_rows(
    stored: DataFrame,
    incoming: DataFrame,
    feed: Feed,
    *columns: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Return the row key and ``columns`` of stored rows that are duplicated in ``incoming``, for use in an anti join.

    Only late-arriving rows, whose date is already stored, can be duplicates. They are usually few enough to broadcast,
    so neither the stored keys nor the batch is shuffled. Pass the stored ``days``, if known, to avoid an extra scan.
    """
    late_keys = pin(
        filter_to_matching_days(
            parse_dated_rows(incoming, feed), stored if days is None else days
        )
        .select(*ROW_KEY)
        .distinct()
    )
    duplicates = stored.join(broadcast_if_small(late_keys), list(ROW_KEY), "left_semi")
    return broadcast_if_small(pin(duplicates.select(*ROW_KEY, *columns)))


def write_by_month(
    batch: Batch, table: str, df: DataFrame, months: MonthSizes
) -> DataFrame:
    return batch.write(table, repartition_small_months(df, months), ["month_start"])
