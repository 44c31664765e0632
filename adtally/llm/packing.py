"""Pack documents into training sequences, splitting only those that exceed the sequence capacity."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from adtally.llm import byte_bpe, ragged
from adtally.llm.chunks import TOKEN_DTYPE
from adtally.llm.packing_plan import Configuration, build_packing_plan
from adtally.llm.runtime import (
    map_texts,
    prepare_session,
    checkpoint_to_storage,
    read_tokenizer_file,
)
from adtally.operators.frames import aggregate
from adtally.operators.ordering import number_rows

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _tokenize_and_split(
    tokenizer: bytes, capacity: int, end_id: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    token_ids, offsets = byte_bpe.load(tokenizer).encode(docs["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_indices = ragged.expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
        + piece_indices * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(
                ragged.parent_indices(ragged.lengths_to_offsets(piece_counts))
            ),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": ragged.to_binary(
                token_ids,
                TOKEN_DTYPE.itemsize * ragged.lengths_to_offsets(ends - starts),
            ),
        }
    )


def split_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer: str = byte_bpe.DEFAULT_TOKENIZER,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces if it exceeds ``capacity``.

    Every piece after a document's first has exactly ``capacity`` tokens. Each output row has ``doc_id``, the index
    ``piece``, ``start`` and ``length`` within the document, and the token ``ids`` as little-endian 32-bit integers.

    A null or empty text yields only ``end_id``. Every input row is treated as a document, including duplicates and
    rows with a null ``doc_id``. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_texts(
        texts_df,
        partial(_tokenize_and_split, read_tokenizer_file(tokenizer), capacity, end_id),
        PIECE_SCHEMA,
    )


def _placement_expr(rank_col: str, plan: dict[Configuration, int]) -> Column:
    """Build an expression that maps a piece's rank to its ``sequence_id`` and ``offset``.

    A *slot* is one offset shared by all sequences of a configuration. Pieces are matched to slots in order of length.
    """
    slots = []
    for (configuration, num_sequences), first_sequence_id in zip(
        plan.items(), ragged.lengths_to_offsets(list(plan.values()))
    ):
        offsets = ragged.lengths_to_offsets(configuration)
        slots += [
            (length, first_sequence_id, offset, num_sequences)
            for length, offset in zip(configuration, offsets)
        ]
    _, first_sequence_ids, offsets, num_sequences = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    first_ranks = ragged.lengths_to_offsets(num_sequences)

    def assign_placements(ranks: pa.Array) -> pa.Array:
        slot_indices = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        sequence_ids = (
            first_sequence_ids[slot_indices]
            + ranks.to_numpy()
            - first_ranks[slot_indices]
        )
        return ragged.to_struct(sequence_id=sequence_ids, offset=offsets[slot_indices])

    return arrow_udf(assign_placements, "sequence_id bigint, offset bigint")(rank_col)


def pack_pieces(pieces_df: DataFrame, capacity: int = 1024) -> DataFrame:
    """Bin-pack pieces contiguously into sequences, assigning each a ``sequence_id`` and an ``offset``.

    Only the ``length`` histogram is collected to the driver. Pieces of equal length are placed in order of ``doc_id``
    and ``piece``. A full-length piece is already a sequence and skips the shuffle, so sequence ids are not
    consecutive. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved. Empty input
    gives an empty result.

    Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    prepare_session(pieces_df.sparkSession)
    checkpointed_df = checkpoint_to_storage(
        pieces_df.selectExpr(
            "length", "monotonically_increasing_id() AS row_id", "struct(*) AS whole"
        )
    )
    full_df = checkpointed_df.filter(f"length = {capacity:d}")
    short_df = checkpointed_df.filter(f"length IS DISTINCT FROM {capacity:d}")
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in aggregate(
        short_df, [f"IF(length BETWEEN 1 AND {capacity:d}, length, 0)"], "count(*)"
    ).collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length from 1 to {capacity}")
    plan = build_packing_plan(demand)
    keys_df = short_df.select("length", "whole.doc_id", "whole.piece", "row_id")
    placements_df = number_rows(keys_df, keys_df.columns, "rank", start=0).select(
        "row_id", _placement_expr("rank", plan).alias("place")
    )

    def with_placement(
        df: DataFrame, sequence_id_expr: str, offset_expr: str
    ) -> DataFrame:
        row_struct = (
            col("whole")
            .withField("sequence_id", expr(sequence_id_expr))
            .withField("offset", expr(offset_expr))
        )
        return df.select(row_struct.alias("whole")).select("whole.*")

    packed_df = with_placement(
        short_df.join(placements_df, "row_id"), "place.sequence_id", "place.offset"
    )
    return packed_df.union(
        with_placement(full_df, f"{sum(plan.values())}L + row_id", "0L")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the start ``offsets`` of its pieces for attention masks."""
    grouped_df = aggregate(
        packed_df,
        ["sequence_id"],
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces",
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(pieces, X'', (joined, piece) -> joined || piece.ids) AS ids",
        "pieces.offset AS offsets",
        "pieces.doc_id AS doc_ids",
    )
