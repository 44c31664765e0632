"""Row hash keys for deduplication."""

from pyspark.sql import DataFrame

from adtally.functions.cells import replace_missing
from adtally.operators.frames import quoted
from adtally.sources.feeds import RECEIVED_AT

ROW_KEY = ("row_key_1", "row_key_2")
ROW_KEY_SCHEMA = ", ".join(f"{column} bigint" for column in ROW_KEY)


def with_row_key(raw_df: DataFrame) -> DataFrame:
    """Add a 128-bit deduplication key, hashed from the raw values of all columns except ``received_at``.

    All missing values are treated as equal. Grouping on the key lets a job shuffle only the columns it needs,
    and lets a load track each seen row in 16 bytes. Among a trillion distinct rows, the probability of any
    hash collision is below one in 10**12.
    """
    hash_inputs = []
    for name, dtype in sorted(raw_df.dtypes):
        if name != RECEIVED_AT:
            column = quoted(name)
            hash_inputs += (
                [replace_missing(column, "''")]
                if dtype == "string"
                else [f"{column} IS NULL", column]
            )
    hash_args = ", ".join(hash_inputs)
    return raw_df.selectExpr(
        "*",
        *(
            f"xxhash64({seed}, {hash_args}) AS {name}"
            for seed, name in enumerate(ROW_KEY)
        ),
    )
