"""Helpers for building DataFrames from SQL expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(group_by).agg(agg_exprs)``, with both given as SQL expressions."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def with_global_aggregate(
    df: DataFrame, name: str, agg_expr: str, source: DataFrame | None = None
) -> DataFrame:
    """Add a global aggregate of ``source`` (default: ``df``) to every row as a scalar subquery, without shuffling rows."""
    return df.withColumn(
        name, aggregate(df if source is None else source, [], agg_expr).scalar()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_rows_sql(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build a select expression that explodes each input row into the given rows of SQL expressions."""
    structs = (
        ", ".join(
            f"{value} AS {column}" for column, value in zip(columns, row, strict=True)
        )
        for row in rows
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it does not start a Python worker."""
    literal = lit(json.dumps(list(rows), default=str))
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(literal, f"array<struct<{schema}>>"))
    )


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"
