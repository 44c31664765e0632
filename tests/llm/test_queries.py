"""Tests for the predefined corpus queries on edge-case and empty Parquet tables."""

import pyarrow.parquet as pq
import pytest

from adtally.crosscheck import find_sql_files, build_standalone_sql
from adtally.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

TEXTS = [*EDGE_CASE_TEXTS, f"{prose(1, 20)}\n \t{prose(2, 20)} "] * 3
NULLABLE_COLUMNS = ("refers_to", "char_distance", "word_distance", "nearest_lang")
QUERIES = [
    queries.sentence_piece_round_trip,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.archived_pages,
    queries.repeated_passages_removed,
    queries.common_lines_removed,
]


@pytest.fixture(scope="module", params=[TEXTS, []], ids=["odd", "empty"])
def stored(request, spark, tmp_path_factory) -> tuple[str, int]:
    data_dir = tmp_path_factory.mktemp("tables")
    extra_columns = [
        "doc_id AS page_id",
        "text AS html",
        "string(NULL) AS url",
        "string(NULL) AS lang",
    ]
    arrow_table = (
        documents(spark, enumerate(request.param))
        .selectExpr("*", *extra_columns)
        .toArrow()
    )
    for table_name in ("documents", "pages"):
        pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")
    return str(data_dir), len(arrow_table)


@pytest.mark.parametrize("query", QUERIES)
def test_query_preserves_row_count_without_unexpected_nulls(spark, stored, query):
    data_dir, n_rows = stored
    result_df = query(spark, data_dir)
    assert len(result_df.drop(*NULLABLE_COLUMNS).dropna().collect()) == n_rows
    if query.__name__ in find_sql_files():
        assert_matches_sql(result_df, build_standalone_sql(query.__name__), data_dir)
