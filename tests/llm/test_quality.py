"""Tests for quality rules against a pure Python reference implementation and held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from adtally.llm import queries
from adtally.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    fit_references,
)
from adtally.sources.feeds import read_input
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_stored_rows,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark, medium_dir) -> list:
    return queries.quality_verdicts(spark, medium_dir).collect()


def test_query_counts_match_reference(verdicts, medium_dir):
    expected = [
        expected_counts(*row)
        for row in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        [[row[name] for name in COUNT_COLUMNS] for row in verdicts], expected
    )


def test_distance_rules_agree_with_held_out_labels(verdicts, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in verdicts
        if row.doc_id in labels and not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\n \n \na b c\na b c \n#|<>",
        "a a a a",
        prose(1, 200_000, vocabulary=90),
        prose(1, 50),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, prose(1, 49))]
    evaluated_df = evaluate_quality(
        documents(spark, rows).withColumn(
            "lang", expr("IF(doc_id % 3 = 0, 'en', NULL)")
        )
    )
    assert_same_rows(
        evaluated_df.select(*COUNT_COLUMNS, "_record"),
        [(*expected_counts(*row), "mine") for row in rows],
    )


def test_distance_rules_handle_bad_language_labels_and_missing_references(
    spark, medium_dir, verdicts
):
    references = fit_references(read_input(spark, medium_dir, "documents"))
    texts = dict(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    german_text = next(
        texts[row.doc_id]
        for row in verdicts
        if row.kept and row.nearest_lang == "de" and row.n_words > 400
    )
    keywords = " ".join(word for word in german_text.split() if len(word) > 7)
    cases = [
        (german_text, "en", True),
        (german_text, None, True),
        (german_text.upper(), "de", False),
        (keywords, "de", False),
        (keywords, None, False),
        (keywords, "a language without a reference", True),
    ]
    docs_df = spark.createDataFrame(cases, "text string, lang string, expected boolean")
    assert (
        evaluate_quality(docs_df, references=references)
        .filter("kept != expected")
        .isEmpty()
    )
    assert (
        evaluate_quality(docs_df, references=[])
        .filter("NOT kept OR char_distance IS NOT NULL")
        .isEmpty()
    )


def test_jensen_shannon_distance():
    distances = jensen_shannon_distance(np.array([[4, 0], [0, 9], [1, 1]]), [2, 0])
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_handles_empty_input(spark):
    assert (
        evaluate_quality(documents(spark, []).withColumn("lang", lit("en"))).collect()
        == []
    )
