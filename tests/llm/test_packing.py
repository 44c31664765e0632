"""Tests for tokenization against the tokenizers library and sequence packing against theoretical lower bounds."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import byte_bpe, queries, ragged
from adtally.llm.packing import assemble_sequences, split_documents, pack_pieces
from adtally.llm.packing_plan import (
    add_best_fit,
    find_max_price_configuration,
    build_packing_plan,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.llm.tokens import EDGE_CASE_TEXT_STRATEGY, TOKENIZER_DEFINITION, library_ids


def sequence_sizes(pieces: list) -> list[int]:
    """Return the size of each sequence, asserting that its pieces are contiguous from offset 0."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    return list(sizes.values())


@settings(max_examples=500, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(texts):
    ids = ragged.to_lists(
        *byte_bpe.load(TOKENIZER_DEFINITION).encode(pa.array(texts, pa.string()))
    )
    assert ids.to_pylist() == list(map(library_ids, texts))


def test_query_splits_documents_and_packs_near_lower_bound(spark, medium_dir):
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        ids = np.array([*library_ids(text), 2], "<u4")
        for piece, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sizes = sequence_sizes(pieces)
    assert max(sizes) <= 1024 and len(sizes) <= sum(sizes) / 1024 + 3


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, as_if_large):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 20_000), *["a tie"] * 50]),
        (3, "one"),
        (None, "no id"),
    ]
    packed_df = pack_pieces(
        with_clashing_columns(split_documents(documents(spark, rows), 16)), 16
    )
    assert (
        max(sequence_sizes(packed_df.collect())) == 16
        and packed_df.first()["rank"] == "mine"
    )
    token_counts = Counter(
        np.frombuffer(
            b"".join(row.ids for row in assemble_sequences(packed_df).collect()), "<u4"
        ).tolist()
    )
    assert token_counts == Counter(
        token for _, text in rows for token in [*library_ids(text), 2]
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(split_documents(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack_pieces(split_documents(documents(spark, [(1, prose(1, 9))])), 4)


@given(st.lists(st.integers(0, 9), min_size=7, max_size=7))
def test_knapsack_solution_is_optimal(prices):
    prices = np.array([0, *prices], float)
    feasible = (
        lengths
        for lengths in combinations_with_replacement(range(8), 7)
        if sum(lengths) <= 7
    )
    best = find_max_price_configuration(prices)
    assert sum(best) <= 7 and prices[list(best)].sum() == max(
        prices[list(lengths)].sum() for lengths in feasible
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**12), min_size=1, max_size=30))
def test_plan_satisfies_demand_exactly(demand):
    packed_counts = [0] * len(demand)
    for configuration, n_sequences in build_packing_plan(
        np.array([0, *demand])
    ).items():
        assert sum(configuration) <= len(demand) and n_sequences > 0
        for length in configuration:
            packed_counts[length - 1] += n_sequences
    assert packed_counts == demand


def test_linear_program_beats_best_fit_on_hard_to_pack_lengths():
    lengths = np.random.default_rng(0).integers(200, 480, 30_000)
    demand = np.bincount(lengths, minlength=1025)
    lower_bound = lengths.sum() / 1024
    assert (
        sum(build_packing_plan(demand).values())
        < 1.01 * lower_bound
        < 1.05 * lower_bound
        < sum(add_best_fit({}, demand).values())
    )
