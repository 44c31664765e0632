"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from adtally.llm import queries, verification
from adtally.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from adtally.llm.segments import SegmentationScheme, allocate_probes
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Document,
    documents,
    apply_random_edits,
    prose,
    read_stored_rows,
)


def build_shingle_sets(rows: list[Document], width: int) -> dict[int, frozenset]:
    def build_shingles(words: list[bytes]) -> frozenset:
        return frozenset(
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
            if words
        )

    return {
        doc_id: build_shingles((text or "").encode().lower().split())
        for doc_id, text in rows
    }


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> Iterator[tuple[int, int, float]]:
    for (id_a, set_a), (id_b, set_b) in combinations(
        sorted(shingle_sets.items(), key=lambda item: len(item[1])), 2
    ):
        if set_a and 100 * len(set_a) >= threshold_pct * len(set_b):
            intersection_size = len(set_a & set_b)
            union_size = len(set_a) + len(set_b) - intersection_size
            if 100 * intersection_size >= threshold_pct * union_size:
                yield min(id_a, id_b), max(id_a, id_b), intersection_size / union_size


def expected_groups(
    rows: list[Document], width: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = build_shingle_sets(rows, width)
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for id_a, id_b, _ in brute_force_similar_pairs(shingle_sets, threshold_pct):
        low, high = sorted([component_ids[id_a], component_ids[id_b]])
        if low < high:
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def test_query_matches_brute_force(spark, medium_dir):
    actual_df = queries.near_duplicate_groups(spark, medium_dir).drop(
        "representative_id"
    )
    assert_same_rows(
        actual_df,
        expected_groups(
            read_stored_rows(medium_dir, "documents", "doc_id", "text"), 3, 90
        ),
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_groups_near_threshold_across_many_blocks(
    spark, overfull_buckets, monkeypatch, width, percent
):
    monkeypatch.setattr(verification, "SHINGLES_PER_BLOCK", 4000)
    base_words = prose(1, 400).split()
    long_text = prose(2, 30_000)
    texts = [apply_random_edits(prose(3, 120), seed, seed % 9) for seed in range(150)]
    texts += [
        apply_random_edits(prose(seed // 3, seed // 3), seed, seed % 5)
        for seed in range(12, 400)
    ]
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [
        " ".join(base_words[-size:])
        for size in (9, 10, 11, 12, 20, 22, 24, 29, 32, 38, 42)
    ]
    texts += [f"{prose(4, 60)} {prose(seed, 12)}" for seed in range(500, 560)]
    texts += [prose(seed, 30, vocabulary=3) for seed in range(60)] + [
        long_text,
        apply_random_edits(long_text, 1, 300),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [(index * 7919 % 1009 - 500, text) for index, text in enumerate(texts)]
    docs_df = documents(spark, [*rows, *rows[:200:7], (None, texts[0])])
    actual_df = find_similarity_groups(docs_df, width, percent / 100).drop(
        "representative_id"
    )
    assert_same_rows(actual_df, expected_groups(rows, width, percent))


def test_linear_pass_resolves_duplicates_matching_only_a_later_original(
    spark, monkeypatch
):
    monkeypatch.setattr(verification, "SHINGLES_PER_BLOCK", 8000)
    monkeypatch.delattr(verification, "_stray_blocks")
    original = prose(1, 300)
    rows = [
        *((seed, apply_random_edits(original, seed, 4)) for seed in range(200)),
        (200, original),
    ]
    assert find_similarity_groups(documents(spark, rows), 3, 0.9).select(
        "component_id"
    ).distinct().collect() == [(0,)]


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, monkeypatch):
    monkeypatch.setattr(verification, "SHINGLES_PER_BLOCK", 3000)
    rows = [
        (seed, apply_random_edits(prose(seed % 4, 100), seed, seed % 5))
        for seed in range(200)
    ]
    first_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(build_shingle_sets(rows, 5).items())
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in first_ids.items()}, 80
    )
    assert_same_rows(find_similar_pairs(documents(spark, rows)), expected)


@pytest.mark.parametrize("percent", [35, 80, 90, 99, 100])
def test_bands_and_probe_budgets_cover_all_size_pairs(percent):
    scheme = SegmentationScheme(3, Fraction(percent, 100))
    larger, smaller = (sizes + 1 for sizes in np.tril_indices(700))
    passes_size_filter = 100 * smaller >= percent * larger
    larger = larger[passes_size_filter]
    smaller = smaller[passes_size_filter]
    max_distance = (
        larger + smaller - 2 * -(-percent * (larger + smaller) // (100 + percent))
    )
    band_diffs = scheme.bands(larger, 0) - scheme.bands(smaller, 0)
    assert (
        band_diffs.max() <= 1
        and (max_distance <= scheme.distance_to_any(smaller)).all()
    )
    for band_offset in (0, 1):
        probe_sizes = larger[band_diffs == band_offset]
        assert (
            scheme.reaches(probe_sizes, band_offset).all()
            and (scheme.segments_to_share(probe_sizes, band_offset) > 0).all()
        )
        assert (
            max_distance[band_diffs == band_offset]
            <= scheme.distance_to_smaller(probe_sizes, band_offset)
        ).all()


def test_probe_allocation_avoids_long_posting_lists():
    assert allocate_probes(
        np.array([900, 0, 2, 0]), np.array([0, 1, 50, 70]), 4
    ).tolist() == [0, 2, 1, 1]


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, text.upper()),
        (9, apply_random_edits(text, 1, 2)),
        (9, text),
        (2, None),
        (3, ""),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "_first", "_copy"
    )
    assert_same_rows(
        deduped_df, [(doc_id, "mine", "mine") for doc_id in (5, 2, 3, None)]
    )


def test_handles_empty_input(spark):
    assert find_similarity_groups(documents(spark, [])).collect() == []
