"""Tests that a tile's bitmap filter prunes most comparisons without false negatives."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm.segments import SegmentationScheme
from adtally.llm.verification import _Tile


def make_templated_text(doc_id: int, n_words: int, n_unique: int) -> str:
    return " ".join(
        f"own{doc_id}-{index}" if index < n_unique else f"fixed{index}"
        for index in range(n_words)
    )


def make_tile(texts: list[str]) -> _Tile:
    rows = [
        {
            "doc_id": doc_id,
            "component": doc_id,
            "centrality": 0,
            "text": text,
            "probes": [1],
            "posts": [1],
        }
        for doc_id, text in enumerate(texts)
    ]
    return _Tile(pa.Table.from_pylist(rows), SegmentationScheme(1, Fraction(9, 10)))


@pytest.mark.parametrize("n_words", [19, 60, 400])
def test_matches_agree_with_brute_force_near_threshold(n_words):
    texts = [
        make_templated_text(doc_id, n_words + doc_id % 3, doc_id % (n_words // 12 + 2))
        for doc_id in range(60)
    ]
    word_sets = [set(text.split()) for text in texts]
    tile = make_tile(texts)
    for probe_id, words in enumerate(word_sets):
        expected = [
            doc_id
            for doc_id, other in enumerate(word_sets)
            if 10 * len(words & other) >= 9 * len(words | other)
        ]
        assert (
            tile.partners(probe_id, np.arange(len(word_sets)))[0].tolist() == expected
        )


def test_bitmap_filter_prunes_pairs_just_below_threshold():
    texts = [make_templated_text(doc_id, 400, 30) for doc_id in range(100)]
    set_a, set_b = (set(text.split()) for text in texts[:2])
    assert 0.85 < len(set_a & set_b) / len(set_a | set_b) < 0.9
    assert make_tile(texts).may_link(0, np.arange(1, 100)).mean() < 0.05
