"""Tests for substring deduplication against SQL and pure Python reference implementations."""

import pytest

from adtally.crosscheck import build_standalone_sql
from adtally.llm import queries, substring_dedup
from adtally.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Document,
    documents,
    apply_random_edits,
    prose,
    split_words,
)


def expected_rows(rows: list[Document], width: int) -> list[tuple]:
    def build_ngrams(doc_id: int | None, text: str | None) -> list[tuple]:
        words = split_words(text) if doc_id is not None else []
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in build_ngrams(doc_id, text):
            min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    expected = []
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(build_ngrams(doc_id, text))
            if min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        kept_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        expected.append(
            (doc_id, kept_words, len(split_words(text)), len(removed_positions))
        )
    return expected


def test_query_matches_sql(spark, medium_dir):
    sql = build_standalone_sql("repeated_passages_removed")
    assert_matches_sql(
        queries.repeated_passages_removed(spark, medium_dir), sql, medium_dir
    )


@pytest.mark.parametrize("width", [1, 13])
def test_handles_many_blocks_skewed_passages_and_edge_cases(
    spark, as_if_large, overfull_buckets, monkeypatch, width
):
    monkeypatch.setattr(substring_dedup, "WORDS_PER_HOLDER", 300)
    passage = prose(1, 60)
    long_text = prose(2, 40_000)
    texts = [
        f"{prose(seed, seed % 30)}\n{passage}\t{prose(-seed, seed % 7)}"
        for seed in range(100, 200)
    ]
    texts += [prose(seed, 150, vocabulary=2) for seed in range(60)] + [
        apply_random_edits(passage, seed, 2) for seed in range(20)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 3, 500),
        "same " * 3000,
        "same " * 12,
        "same " * 13,
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [(index * 7919 % 1009 - 500, text) for index, text in enumerate(texts)]
    rows += [
        rows[5],
        (rows[6][0], long_text[:900]),
        (None, passage),
        (-(2**63), texts[130]),
        (2**63 - 1, texts[130]),
    ]
    deduped_rows = remove_duplicate_spans(documents(spark, rows), width).collect()
    assert_same_rows(
        [
            (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
            for row in deduped_rows
        ],
        expected_rows(rows, width),
    )
    assert {(row["_spans"], row["start"], row["a.b"]) for row in deduped_rows} == {
        ("mine",) * 3
    }
    assert {row.text for row in deduped_rows if not row.n_removed} <= {
        text for _, text in rows
    }


def test_detects_ngram_across_span_boundary(spark):
    rows = [(1, "a b c d e x"), (2, "y y d e f"), (3, "new a b c d e f\nand  more")]
    spans_df = find_duplicate_spans(documents(spark, rows), width=3).drop("text_hash")
    assert_same_rows(spans_df, [(3, 1, 5, 1, 0), (3, 4, 3, 2, 2)])
    assert (
        remove_duplicate_spans(documents(spark, rows), width=3)
        .filter("doc_id = 3")
        .first()
        .text
        == "new and  more"
    )


def test_exact_duplicate_yields_single_span(spark):
    spans_df = find_duplicate_spans(
        documents(spark, [(1, prose(1, 5000)), (2, prose(1, 5000))])
    )
    assert_same_rows(spans_df.drop("text_hash"), [(2, 0, 5000, 1, 0)])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, " ")]])
def test_handles_input_without_words(spark, rows):
    deduped_df = remove_duplicate_spans(documents(spark, rows)).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    assert_same_rows(deduped_df, [(*row, 0, 0) for row in rows])
