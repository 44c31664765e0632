"""Row numbers, running totals and lagged values over sequences too large for one task.

An unpartitioned window, or one with a single huge partition, sends all its rows to one task. These
operators instead split the sorted rows into range partitions (*runs*) of roughly equal size, compute within
each partition, and propagate one summary row from each partition to the later ones.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from adtally.operators.frames import aggregate
from adtally.operators.ranking import parse_sort_keys
from adtally.sources.scratch import pin


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ``df`` and add a partition ID (``_run``) and a row ID (``_place``) that is consecutive per partition.

    Range boundaries are sampled, so the result is materialized to keep them stable across readers and retries.
    """
    sorted_df = df.orderBy(*parse_sort_keys(order_by))
    return pin(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _place",
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers, ordered by ``order_by``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    run_stats = sorted(
        aggregate(sorted_df, ["_run"], "min(_place)", "count(*)").collect()
    )
    run_starts = accumulate((row_count for _, _, row_count in run_stats), initial=start)
    offsets = {
        run_id: run_start - min_row_id
        for (run_id, min_row_id, _), run_start in zip(run_stats, run_starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(run_id, 0)}L" for run_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        f"_place + array({offsets_sql})[_run] AS {output_column}", *df.columns
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    before: Mapping[str, str],
    onward: Mapping[str, str],
) -> DataFrame:
    """Add running totals ordered by ``order_by``, given as mappings of output name to source column.

    Totals in ``before`` cover all preceding rows; those in ``onward`` cover the current and all following rows.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sum_specs = [
        (name, column, "ASC", preceding_frame) for name, column in before.items()
    ]
    sum_specs += [
        (name, column, "DESC", "ROWS UNBOUNDED PRECEDING")
        for name, column in onward.items()
    ]
    sorted_df = _range_partition_and_sort(df, order_by)
    # One row per run, so the size is bounded by the number of shuffle partitions.
    offsets_df = aggregate(
        sorted_df,
        ["_run"],
        *(f"sum({column}) AS {name}" for name, column, _, _ in sum_specs),
    ).selectExpr(
        "_run",
        *(
            f"sum({name}) OVER (ORDER BY _run {direction} {preceding_frame}) AS _{name}"
            for name, _, direction, _ in sum_specs
        ),
    )
    return sorted_df.join(broadcast(offsets_df), "_run").selectExpr(
        *df.columns,
        *(
            f"""coalesce(_{name}, 0)
                + coalesce(sum({column}) OVER (PARTITION BY _run ORDER BY _place {direction} {frame}), 0) AS {name}"""
            for name, column, direction, frame in sum_specs
        ),
    )


def with_preceding_values(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[str],
    latest: Mapping[str, str],
    recent: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Add values from the preceding rows in each group. ``order_by`` must be unique within a group.

    ``latest`` maps an output name to a source column, and yields its last preceding non-null value.
    ``recent`` maps an output name to a non-null column and a count, and yields that many preceding values as
    an array, oldest first.
    """
    recent = recent or {}
    run_window = f"PARTITION BY {group_key}, _run ORDER BY {', '.join(order_by)}"
    cross_run_window = f"PARTITION BY {group_key} ORDER BY _run"

    def last_value_sql(column: str, window: str) -> str:
        return f"last({column}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def last_n_values_sql(column: str, count: int, window: str) -> str:
        return f"collect_list({column}) OVER ({window} ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING)"

    def array_tail_sql(array_expr: str, count: int) -> str:
        return f"slice({array_expr}, greatest(size({array_expr}) - {count}, 0) + 1, {count})"

    windowed_df = _range_partition_and_sort(df, [group_key, *order_by]).selectExpr(
        "*",
        f"lead(_run) OVER ({run_window}) IS NULL AS _ends_run",
        *(
            f"{last_value_sql(column, run_window)} AS {name}"
            for name, column in latest.items()
        ),
        *(
            f"{last_n_values_sql(column, count, run_window)} AS {name}"
            for name, (column, count) in recent.items()
        ),
    )
    run_ends_df = windowed_df.filter("_ends_run").selectExpr(
        group_key,
        "_run",
        *(f"coalesce({column}, {name}) AS {name}" for name, column in latest.items()),
        *(
            f"{array_tail_sql(f'array_append({name}, {column})', count)} AS {name}"
            for name, (column, count) in recent.items()
        ),
    )
    carryover_df = run_ends_df.selectExpr(
        group_key,
        "_run",
        f"row_number() OVER ({cross_run_window}) > 1 AS _continues",
        *(f"{last_value_sql(name, cross_run_window)} AS _{name}" for name in latest),
        *(
            f"flatten({last_n_values_sql(name, count, cross_run_window)}) AS _{name}"
            for name, (_, count) in recent.items()
        ),
    ).filter("_continues")
    return windowed_df.join(carryover_df, [group_key, "_run"], "left").selectExpr(
        *df.columns,
        *(f"coalesce({name}, _{name}) AS {name}" for name in latest),
        *(
            f"{array_tail_sql(f'coalesce(_{name} || {name}, {name})', count)} AS {name}"
            for name, (_, count) in recent.items()
        ),
    )
