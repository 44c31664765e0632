"""Streaming deduplication by row key."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adtally.cleaning.copies import ROW_KEY

BYTES_PER_RUN = 32 * 1024 * 1024
ROWS_PER_BATCH = 10_000


def _sort_and_deduplicate(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    keys = np.column_stack([table[column].to_numpy() for column in ROW_KEY])
    sort_indices = np.argsort(keys[:, 0].astype(np.uint64).byteswap())
    keys = keys[sort_indices]
    is_first = np.ones(len(sort_indices), bool)
    is_first[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return table.take(sort_indices[is_first]).to_batches(ROWS_PER_BATCH)


def drop_nearby_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition into size-bounded runs, each deduplicated and sorted in key byte order.

    The state store uses the same order, and lookups and inserts are faster for adjacent keys than for random ones.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_PER_RUN:
            yield from _sort_and_deduplicate(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _sort_and_deduplicate(buffer)


def first_copies(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by row key, returning the key and ``columns``. Only the keys are kept in state.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to a single task. Deduplicating locally
    before the shuffle prevents a heavily duplicated row from causing skew.
    """
    df = stream_df.selectExpr(*ROW_KEY, *columns)
    return df.mapInArrow(drop_nearby_copies, df.schema).dropDuplicates(list(ROW_KEY))
