"""Tests for line deduplication against SQL and pure Python reference implementations."""

import random
import re
from collections import defaultdict

from adtally.crosscheck import build_standalone_sql
from adtally.llm import queries
from adtally.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.comparing import assert_matches_sql, assert_same_rows, get_final_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, Document, documents, prose

NOTICE = "All Rights Reserved, Änd More"


def expected_rows(rows: list[Document]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None or max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return expected


def test_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.common_lines_removed(spark, medium_dir),
        build_standalone_sql("common_lines_removed"),
        medium_dir,
    )


def test_handles_skewed_lines_long_texts_and_edge_cases(spark, as_if_large):
    rng = random.Random(1)
    variants = [
        NOTICE,
        f" \x0b{NOTICE.replace('All', 'ALL')}\r",
        NOTICE.lower(),
        "é" * 19,
        "é" * 20,
        "",
    ]
    line_pool = variants * 20 + [prose(seed, 5) for seed in range(300)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=6))) for doc_id in range(-50, 150)
    ]
    long_text = "\n".join(
        NOTICE if line_no % 997 in (0, 63, 64) else f"line {line_no}"
        for line_no in range(30_000)
    )
    rows += [
        (-60, long_text),
        *enumerate(EDGE_CASE_TEXTS, 200),
        rows[0],
        rows[0],
        (rows[1][0], NOTICE),
        (None, NOTICE),
    ]
    deduped_df = drop_common_lines(documents(spark, rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"), expected_rows(rows)
    )
    assert_same_rows(
        deduped_df.select("_keep", "_doc_id", "text_hash", "`a.b`").distinct(),
        [("mine",) * 4],
    )


def test_keeps_line_repeated_in_only_two_documents(spark):
    rows = [(1, f"{NOTICE}\n{NOTICE}\n{NOTICE}"), (2, NOTICE), (2, NOTICE)]
    assert build_keep_bitmaps(documents(spark, rows)).isEmpty()


def test_bitmaps_skip_runs_of_kept_lines(spark):
    rows = [(1, "\n" * 641 + NOTICE), (2, NOTICE), (3, NOTICE)]
    bitmaps = {
        row.doc_id: row.keep
        for row in build_keep_bitmaps(documents(spark, rows)).collect()
    }
    assert bitmaps == {1: [(10, ~0b10)], 2: [(0, ~0b1)]}


def test_plan_uses_range_partitioning_and_no_python_udfs(spark, small_dir):
    plan = get_final_plan(queries.common_lines_removed(spark, small_dir))
    assert "rangepartitioning(high" in plan and not re.search(
        r"Python|Arrow|Pandas|hashpartitioning\(high", plan
    )


def test_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
