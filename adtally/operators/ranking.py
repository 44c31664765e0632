"""Global and per-group top-k operators. Both keep only k rows per group and task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc


def parse_sort_keys(order_by: Sequence[str]) -> list[Column]:
    """Convert column names with an optional `` DESC`` suffix to sort expressions."""
    return [
        desc(key.removesuffix(" DESC")) if key.endswith(" DESC") else asc(key)
        for key in order_by
    ]


def top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with a 1-based ``rank_no`` as the first column."""
    top_df = df.orderBy(*parse_sort_keys(order_by)).limit(limit)
    return top_df.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS rank_no", "*"
    )


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank_no`` as the first column."""
    if not group_keys:
        return top_rows(df, order_by, limit)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr(f"{rank_expr} AS rank_no", "*").filter(
        f"rank_no <= {int(limit)}"
    )
