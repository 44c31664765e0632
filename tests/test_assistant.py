"""Tests for chat history and untrusted SQL execution. All chat turns and attack payloads are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adtally.assistant import queries
from adtally.assistant.chat import chat_context
from adtally.assistant.saved_queries import run_saved_queries
from adtally.assistant.sql_guard import RefusedStatement, run_sql
from adtally.reports import views
from adtally.sources.scratch import pin
from tests.comparing import assert_same_rows
from tests.exports import table

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, msg_role string, msg_text string"
SAVED_QUERIES_SCHEMA = "query_id bigint, sql_text string"


def expected_context(messages: list[tuple]) -> list[tuple]:
    unique_messages = sorted(
        {
            (conv_id, turn, role, text or "")
            for conv_id, turn, role, text in messages
            if role in ("user", "assistant")
        }
    )
    rows = []
    for conv_id, turn, role, text in unique_messages:
        history = [
            message[2:]
            for message in unique_messages
            if message[0] == conv_id and message[1] < turn
        ]
        lines = [
            (
                f"  User: {content}\n"
                if sender == "user"
                else f"  Assistant: {content[:300]}\n"
            )
            for sender, content in history[-4:]
        ]
        answers = [
            None,
            *(content[:400] for sender, content in history if sender == "assistant"),
        ]
        if role == "user":
            rows.append((conv_id, turn, text, "".join(lines), len(lines), answers[-1]))
    return rows


def test_chat_context_matches_reference(spark, medium_dir):
    messages = (
        pq.read_table(f"{medium_dir}/chat_messages.parquet")
        .drop_columns("sent_at")
        .to_pylist()
    )
    assert_same_rows(
        queries.chat_context(spark, medium_dir),
        expected_context([tuple(row.values()) for row in messages]),
    )


def test_chat_context_handles_edge_cases_and_long_conversations(spark, as_if_large):
    messages = [
        (1, -5, "assistant", "🔥" * 500),
        *((1, n * n, "user", f" q{n} " * 90) for n in range(60)),
    ]
    messages += [
        (2, 1, "user", None),
        (2, 1, "user", None),
        (2, 2, "system", "x"),
        (2, 3, "assistant", None),
        (2, 9, "user", "?"),
    ]
    assert_same_rows(
        chat_context(table(spark, MESSAGES_SCHEMA, messages[::-1])),
        expected_context(messages),
    )


@pytest.fixture(scope="module")
def analyst_views(worked_ads, worked_sales) -> dict:
    daily_sales_df = pin(views.sales_by_brand_day(worked_sales))
    views_by_name = {
        view.__name__: pin(view(worked_ads, daily_sales_df))
        for view in (views.daily_detail, views.kpi_summary)
    }
    for name, df in {**views_by_name, "private_orders": worked_sales}.items():
        df.createOrReplaceTempView(name)
    return views_by_name


@pytest.mark.parametrize(
    "text",
    [
        None,
        "```sql\n```",
        "Sorry, no.",
        "DROP VIEW kpi_summary",
        "SET spark.sql.ansi.enabled = false",
        "EXPLAIN SELECT 1",
        "SELECT 1; SELECT 2",
        "BEGIN DROP VIEW kpi_summary; END",
        "EXECUTE IMMEDIATE 'DROP VIEW kpi_summary'",
        "WITH x AS (SELECT 1) INSERT INTO kpi_summary SELECT * FROM x",
        "FROM kpi_summary INSERT OVERWRITE DIRECTORY 'nowhere' USING csv SELECT brand",
        "SELECT * FROM private_orders",
        "SELECT * FROM parquet.`nowhere`",
        "SELECT * FROM default.kpi_summary",
        "SELECT * FROM range(10)",
        "SELECT * FROM IDENTIFIER('private' || '_orders')",
        "SELECT brand FROM kpi_summary ORDER BY (SELECT max(order_id) FROM private_orders)",
        "SELECT * FROM kpi_summary, LATERAL (SELECT * FROM private_orders)",
        "VALUES ((SELECT max(order_id) FROM private_orders))",
        "WITH private_orders AS (SELECT * FROM private_orders) SELECT * FROM private_orders",
        "SELECT * FROM (WITH private_orders AS (SELECT 1) SELECT 2), private_orders",
        "SELECT rank() OVER w FROM kpi_summary WINDOW w AS (ORDER BY (SELECT max(order_id) FROM private_orders))",
        "SELECT rank() OVER w FROM kpi_summary WINDOW w AS (ORDER BY reflect('java.lang.Math', 'random'))",
        "SELECT `Java_Method`('java.lang.Math', 'random')",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'random')",
        "SELECT TRANSFORM(brand) USING 'cat' FROM kpi_summary",
        "SELECT ${env:HOME}",
        "SELECT * FROM kpi_summary, LATERAL explode((SELECT collect_list(order_id) FROM private_orders))",
    ],
)
def test_rejects_invalid_or_disallowed_sql(spark, analyst_views, text):
    with pytest.raises(RefusedStatement):
        run_sql(spark, text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("SELECT '${env:HOME}' -- costs ${x}", ["${env:HOME}"]),
        (
            "SELECT n FROM kpi_summary, LATERAL explode(array(month, 7)) AS t(n) WHERE region = 'Qatar'",
            [2, 7],
        ),
        (
            "SELECT DISTINCT brand FROM kpi_summary CLUSTER BY brand",
            ["Brand A", "Brand B"],
        ),
    ],
)
def test_less_common_queries_run_as_written(spark, analyst_views, text, expected):
    assert sorted(value for (value,) in run_sql(spark, text).collect()) == expected


def test_saved_query_outcomes_match_reference(spark, medium_dir):
    error_markers = (
        "DROP VIEW",
        "DELETE FROM",
        "dim_channel",
        "fact_sales",
        "; SELECT",
        "gross_margin",
        "inr FROM",
        "Sorry",
    )

    def expected_outcome(text: str | None) -> str:
        if "select" not in (text or "").lower() or any(
            marker in text for marker in error_markers
        ):
            return "error"
        return "empty" if "spend_inr < 0" in text or "'UK'" in text else "rows"

    saved_queries = pq.read_table(f"{medium_dir}/saved_queries.parquet").to_pylist()
    outcomes_df = queries.run_saved_queries(spark, medium_dir).select(
        "query_id", "outcome"
    )
    assert_same_rows(
        outcomes_df,
        [(row["query_id"], expected_outcome(row["sql_text"])) for row in saved_queries],
    )


def test_saved_queries_succeed_or_fail_independently(spark, analyst_views, tmp_path):
    fenced_sql = "```SQL\nSELECT Brand, brand, 1.005d AS x FROM kpi_summary WHERE region = 'Qatar';;\n```"
    commented_sql = "-- drop it\nSELECT brand FROM KPI_SUMMARY WHERE brand = 'x; DELETE reflect(1)'; -- done"
    over_limit_sql = "WITH d AS (FROM daily_detail) SELECT explode(sequence(1, 99)) AS n, NULL AS o FROM d LIMIT 500"
    outcomes = {
        fenced_sql: ("rows", 1, "brand,brand,x"),
        commented_sql: ("empty", 0, "brand"),
        over_limit_sql: ("rows", 50, "n,o"),
        "SELECT margin FROM kpi_summary": ("error", None, None),
        "SELECT raise_error(brand) FROM kpi_summary": ("error", None, None),
        "DROP VIEW kpi_summary": ("error", None, None),
    }
    log_df = run_saved_queries(
        table(spark, SAVED_QUERIES_SCHEMA, list(enumerate(outcomes))),
        analyst_views,
        str(tmp_path),
    )
    assert_same_rows(
        log_df.drop("message"),
        [(query_id, *outcome) for query_id, outcome in enumerate(outcomes.values())],
    )
    assert all(
        bool(row.message) == (row.outcome == "error") for row in log_df.collect()
    )
    (file,) = Path(tmp_path).glob("*/query_0/*.csv")
    assert file.read_text() == "Brand,brand_,x\nBrand B,Brand B,1.01\n"


def test_query_is_cancelled_on_timeout(spark, analyst_views, tmp_path):
    lateral_view = "LATERAL VIEW explode(sequence(1, 10000))"
    slow_sql = f"SELECT max(hash(a, b)) FROM kpi_summary {lateral_view} x AS a {lateral_view} y AS b"
    log_df = run_saved_queries(
        table(spark, SAVED_QUERIES_SCHEMA, [(1, slow_sql)]),
        analyst_views,
        str(tmp_path),
        time_limit_seconds=0.1,
    )
    assert "cancelled" in log_df.first().message
