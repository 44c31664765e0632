"""A many-to-one join that handles large lookup tables and skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from adtally.operators.frames import (
    aggregate,
    create_literal_table,
    with_global_aggregate,
)
from adtally.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.adtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_CELL = 16
BYTES_PER_HASHED_KEY = 128
SALTS_PER_SHARE = 16


def measure_size_in_memory(df: DataFrame) -> int:
    """Estimate the decoded size of ``df`` in bytes. File sizes greatly understate this for repeated strings."""
    size_exprs = [str(BYTES_PER_CELL * len(df.columns))]
    for column, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "struct", "map")):
            size_exprs.append(f"coalesce(bigint(octet_length(string({column}))), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a semi/anti join hint to materialized fixed-width keys: broadcast if small, otherwise sort-merge."""
    can_broadcast = keys_df.count() * BYTES_PER_HASHED_KEY <= get_broadcast_threshold(
        keys_df.sparkSession
    )
    return keys_df.hint("broadcast" if can_broadcast else "merge")


class JoinFigures(NamedTuple):
    """Statistics for choosing a lookup join strategy. Store them with the tables to plan without running a job."""

    lookup_bytes: int
    hot_keys: list[dict]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        weight: str = "1",
    ) -> "JoinFigures":
        """Compute statistics for both sides. Each row of ``df`` represents ``weight`` rows of the join."""
        return cls(
            measure_size_in_memory(lookup_df), _find_hot_keys(df, join_keys, weight)
        )

    @classmethod
    def for_one_join(
        cls,
        df: DataFrame,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        weight: str = "1",
    ) -> "JoinFigures":
        """Like ``of``, but for single-use statistics: skip scanning ``df`` if this session broadcasts the lookup."""
        size = measure_size_in_memory(lookup_df)
        return cls(
            size,
            (
                _find_hot_keys(df, join_keys, weight)
                if size > get_broadcast_threshold(df.sparkSession)
                else []
            ),
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    figures: JoinFigures | None = None,
    *,
    unique: bool = False,
) -> DataFrame:
    """Inner or left join ``df`` to a stored or materialized ``lookup_df`` that has one or a few rows per key.

    A lookup no larger than ``spark.adtally.broadcastBytes`` is broadcast. A larger one uses a shuffle join,
    with hot keys salted across many tasks. The salt is a hash of all columns and the partition ID, or of
    ``spread_by`` if given, which preserves predicate pushdown and column pruning.

    If the lookup's keys are ``unique``, Spark eliminates a shuffled left join when none of its columns are used.
    """
    spark = df.sparkSession
    if (
        figures.lookup_bytes if figures else measure_size_in_memory(lookup_df)
    ) <= get_broadcast_threshold(spark):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    hot_keys_df = create_literal_table(
        spark,
        figures.hot_keys if figures else _find_hot_keys(df, join_keys),
        "_key_hash long, _salts long",
    )

    def with_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.selectExpr("*", _key_hash(join_keys)).join(
            broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.selectExpr(*side_df.columns, f"{salt_expr} AS _salt")

    salt_inputs = ", ".join(spread_by or [*df.columns, "spark_partition_id()"])
    salted_df = with_salt(df, f"pmod(xxhash64({salt_inputs}), coalesce(_salts, 1))")
    replicated_df = with_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    if unique:
        replicated_df = replicated_df.dropDuplicates([*join_keys, "_salt"])
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _key_hash(join_keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(join_keys)}) AS _key_hash"


def _find_hot_keys(
    df: DataFrame, join_keys: Sequence[str], weight: str = "1"
) -> list[dict]:
    """Collect hashes and salt counts of keys above the mean partition size. The partition count bounds the result."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts_df = aggregate(df, [_key_hash(join_keys)], f"sum({weight}) AS key_rows")
    hot_keys_df = with_global_aggregate(
        counts_df, "fair_share", f"sum(key_rows) / {num_partitions}"
    ).filter("key_rows > fair_share")
    salts_df = hot_keys_df.selectExpr(
        "_key_hash", f"ceil({SALTS_PER_SHARE} * key_rows / fair_share) AS _salts"
    )
    return [row.asDict() for row in salts_df.collect()]
