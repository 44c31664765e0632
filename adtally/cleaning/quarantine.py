"""Quarantine the rows dropped during cleaning in their raw form, so they can be corrected and resubmitted."""

from pyspark.sql import DataFrame

from adtally.cleaning.copies import ROW_KEY, with_row_key
from adtally.cleaning.rows import parse_rows
from adtally.functions import cells
from adtally.functions.arithmetic import total
from adtally.operators.frames import aggregate, quoted
from adtally.operators.joins import lookup_join
from adtally.sources.feeds import RECEIVED_AT, Feed
from adtally.sources.scratch import pin

LOSS_AMOUNT_COLUMNS = {"ads": "spend_inr", "store": "total_sales_inr"}


def get_dropped_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the raw rows that cleaning drops, each with a ``reason``: duplicate, missing_date or invalid_date.

    Duplicates are detected by counting row keys, and only rows with a duplicate key or no valid date are ranked.
    Cleaning keeps the earliest occurrence. Ranking runs in two stages, within each input partition and then across
    the first rows of those partitions, so a heavily skewed key is never shuffled to a single task.
    """
    keyed_rows = with_row_key(raw)
    duplicate_keys = pin(
        aggregate(keyed_rows, ROW_KEY, "count(*) > 1 AS _is_repeated").filter(
            "_is_repeated"
        )
    )
    date_is_null = (
        f"{cells.day_first_date('report_date', feed.other_date_formats)} IS NULL"
    )
    key_columns = ", ".join(ROW_KEY)
    order_by = (
        f"ORDER BY {RECEIVED_AT}, _split"
        if RECEIVED_AT in raw.columns
        else "ORDER BY _split"
    )
    local_rank = f"row_number() OVER (PARTITION BY {key_columns}, _split {order_by})"
    global_rank = f"row_number() OVER (PARTITION BY {key_columns}, if(_first_in_split, -1, _split) {order_by})"
    reason_expr = f"""CASE
        WHEN NOT _first_in_split OR {global_rank} > 1 THEN 'duplicate'
        WHEN {cells.is_missing("report_date")} THEN 'missing_date'
        WHEN {date_is_null} THEN 'invalid_date'
    END"""
    return (
        lookup_join(keyed_rows, duplicate_keys, ROW_KEY, "left")
        .filter(f"_is_repeated OR {date_is_null}")
        .selectExpr("*", "spark_partition_id() AS _split")
        .selectExpr("*", f"{local_rank} = 1 AS _first_in_split")
        .selectExpr(*map(quoted, raw.columns), f"{reason_expr} AS reason")
        .filter("reason IS NOT NULL")
    )


def losses_by_brand(dropped_rows: DataFrame, feed: Feed) -> DataFrame:
    """Count dropped rows and sum their spend or gross sales by brand and reason."""
    amounts = parse_rows(dropped_rows, feed, ["reason"]).selectExpr(
        f"'{feed.name}' AS feed",
        "brand",
        "reason",
        f"{cells.repair_number(LOSS_AMOUNT_COLUMNS[feed.name])} AS amount",
    )
    return aggregate(
        amounts,
        ["feed", "brand", "reason"],
        "count(*) AS row_count",
        f"{total('amount')} AS amount_inr",
    )
