"""Tests for incremental token counts against fully re-encoding each edited text."""

import random

from pyspark.sql.functions import expr

from adtally.llm.token_counts import apply_edit_log, apply_edits, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.llm.tokens import FRAGMENTS, library_ids

EDIT_LOG_SCHEMA = (
    "doc_id bigint, edit_no int, start int, length int, replacement string"
)


def test_counts_match_after_two_batches_of_random_edits(spark):
    rng = random.Random(1)

    def make_random_text(fragment_limit: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(make_random_text(400) for _ in range(400))])
    )
    counts_df = count_tokens(documents(spark, texts.items()))
    assert_same_rows(
        counts_df.select("text", "n_tokens"),
        [(text, len(library_ids(text))) for text in texts.values()],
    )
    for _ in range(2):
        edit_log = []
        for edit_no, doc_id in enumerate(list(texts) * 10):
            text = texts[doc_id] or ""
            start = rng.randrange(len(text) + 3)
            length = rng.choice([0, 0, 1, 1, 2, 9, 150])
            replacement = make_random_text(rng.choice([1, 2, 3, 200]))
            texts[doc_id] = text[:start] + replacement + text[start + length :]
            edit_log.append((doc_id, edit_no, start, length, replacement))
        counts_df = apply_edit_log(
            counts_df, spark.createDataFrame(edit_log + edit_log[:9], EDIT_LOG_SCHEMA)
        )
    assert_same_rows(
        counts_df.select("text", "n_tokens"),
        [(text, len(library_ids(text))) for text in texts.values()],
    )


def test_edit_in_long_text_reencodes_only_a_small_region(spark):
    edits = expr(
        "array(struct(500000 AS start, 3 AS length, ' fresh words ' AS replacement))"
    )
    edited = apply_edits(
        count_tokens(documents(spark, [(1, prose(1, 150_000))])), edits
    ).first()
    assert (
        edited.n_tokens == len(library_ids(edited.text))
        and "fresh" in edited.text
        and edited.encoded_chars < 200
    )


def test_handles_invalid_edits_stale_trees_and_duplicate_rows(spark):
    rows = [
        (1, "one two"),
        (1, "one two"),
        (2, None),
        (None, "no id"),
        (3, "stale"),
        (4, "lost"),
    ]
    counts_df = count_tokens(documents(spark, rows)).withColumns(
        {
            "text": expr("IF(doc_id = 3, 'changed since', text)"),
            "token_tree": expr("IF(doc_id = 4, NULL, token_tree)"),
        }
    )
    edit_log = [
        (1, 1, -5, 3, None),
        (1, 2, None, 3, "skipped"),
        (1, 2, 99, None, "!"),
        (None, 1, 0, 1, ""),
        (9, 1, 0, 1, ""),
    ]
    edited_df = apply_edit_log(
        counts_df, spark.createDataFrame(edit_log, EDIT_LOG_SCHEMA)
    )
    expected_texts = [" two!", " two!", None, "no id", "changed since", "lost"]
    assert_same_rows(
        edited_df.select("text", "n_tokens", "_edits"),
        [(text, len(library_ids(text)), "mine") for text in expected_texts],
    )


def test_handles_empty_input(spark):
    assert (
        apply_edit_log(
            count_tokens(documents(spark, [])),
            spark.createDataFrame([], EDIT_LOG_SCHEMA),
        ).collect()
        == []
    )
