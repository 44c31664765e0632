"""Data quality checks for constraints that Parquet can't enforce. Each takes a mapping of table names to DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from adtally.operators.frames import aggregate, explode_rows_sql, union_all

type Tables = Mapping[str, DataFrame]

PRIMARY_KEYS = {
    "dim_date": "date_id",
    "dim_campaign": "campaign_id",
    "dim_channel": "channel_id",
    "fact_campaign_performance": "perf_id",
    "fact_sales": "sale_id",
}

# Each foreign key has the same name as the primary key it references.
FOREIGN_KEYS = {
    "fact_campaign_performance": ("date_id", "campaign_id"),
    "fact_sales": ("date_id", "channel_id"),
}

CRITICAL_COLUMNS = {
    "fact_campaign_performance": ("date_id", "campaign_id", "spend_inr"),
    "fact_sales": ("date_id", "channel_id"),
}


def check_row_counts(tables: Tables, views: Tables) -> DataFrame:
    """Count the rows in every table and view. Empty relations fail the check."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS relation_name", f"'{kind}' AS kind", "count(*) AS row_count"
        )
        for kind, relations in (("table", tables), ("view", views))
        for name, df in relations.items()
    ).selectExpr("*", "row_count > 0 AS passed")


def check_not_null(
    tables: Tables, required_columns: Mapping[str, Sequence[str]] = CRITICAL_COLUMNS
) -> DataFrame:
    """Count the nulls in the required columns, with one pass over each table."""
    return union_all(
        tables[table]
        .selectExpr(
            "count(*) AS _rows", *(f"count({column}) AS {column}" for column in columns)
        )
        .selectExpr(
            explode_rows_sql(
                ["table_name", "column_name", "row_count", "null_count"],
                (
                    [f"'{table}'", f"'{column}'", "_rows", f"_rows - {column}"]
                    for column in columns
                ),
            )
        )
        for table, columns in required_columns.items()
    ).selectExpr("*", "null_count = 0 AS passed")


def _unpivot_keys(table: str, df: DataFrame) -> DataFrame:
    dtypes = dict(df.dtypes)
    values = (
        [
            f"'{table}'",
            f"'{key}'",
            f"bigint(unix_date({key}))" if dtypes[key] == "date" else f"bigint({key})",
        ]
        for key in (PRIMARY_KEYS[table], *FOREIGN_KEYS.get(table, ()))
    )
    return df.selectExpr(
        explode_rows_sql(["table_name", "key_name", "key_value"], values)
    )


def check_keys(tables: Tables) -> DataFrame:
    """Count duplicate primary key values and fact rows with null or orphaned foreign keys.

    All nine checks share one aggregation that counts each key value per table. This needs one scan
    of each table and no join, so a heavily skewed campaign key is not a bottleneck.
    """
    key_counts = aggregate(
        union_all(_unpivot_keys(table, tables[table]) for table in PRIMARY_KEYS),
        ["key_name", "key_value"],
        *(f"count_if(table_name = '{table}') AS {table}" for table in PRIMARY_KEYS),
    )
    table_by_primary_key = {key: table for table, key in PRIMARY_KEYS.items()}
    checks = [
        ("primary_key", table, key, f"int({table} > 1)")
        for table, key in PRIMARY_KEYS.items()
    ]
    checks += [
        (
            "foreign_key",
            table,
            key,
            f"if({table_by_primary_key[key]} = 0 OR key_value IS NULL, {table}, 0)",
        )
        for table, keys in FOREIGN_KEYS.items()
        for key in keys
    ]
    result_structs = ", ".join(f"""struct(
            '{kind}' AS check_kind, '{table}' AS table_name, '{key}' AS column_name,
            coalesce(sum({table}) FILTER (WHERE key_name = '{key}'), 0) AS row_count,
            coalesce(sum({violations_expr}) FILTER (WHERE key_name = '{key}'), 0) AS violations
        )""" for kind, table, key, violations_expr in checks)
    results = key_counts.selectExpr(f"array({result_structs}) AS results")
    return results.selectExpr("inline(results)").selectExpr(
        "*", "violations = 0 AS passed"
    )
