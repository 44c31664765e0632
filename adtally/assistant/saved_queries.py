"""Batch execution of untrusted SQL statements, isolating failures and recording each statement's outcome."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from adtally.assistant.sql_guard import ANALYST_VIEWS, RefusedStatement, run_sql
from adtally.operators.frames import create_literal_table
from adtally.session import run_concurrently
from adtally.sources.csv_export import export_csv
from adtally.sources.releases import Release, begin_release
from adtally.sources.scratch import pin

OUTCOME_SCHEMA = "query_id bigint, outcome string, row_count bigint, column_names string, message string"


@contextmanager
def _time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """After ``seconds``, cancel this thread's running Spark jobs and any it starts later within the context."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        finished.wait(seconds)
        while not finished.wait(0.2):
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def _execute_saved_query(
    saved: Row, release: Release, time_limit_seconds: float | None
) -> dict:
    try:
        with (
            _time_limit(release.spark, time_limit_seconds)
            if time_limit_seconds
            else nullcontext()
        ):
            result = pin(run_sql(release.spark, saved.sql_text))
        export_csv(result, release, f"query_{saved.query_id}")
    except (RefusedStatement, RecursionError, PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        return {
            "query_id": saved.query_id,
            "outcome": "error",
            "message": str(cause).strip().partition("\n")[0],
        }
    row_count = result.count()
    return {
        "query_id": saved.query_id,
        "outcome": "rows" if row_count else "empty",
        "row_count": row_count,
        "column_names": ",".join(result.columns).lower(),
    }


def run_saved_queries(
    saved_queries: DataFrame,
    views: Mapping[str, DataFrame],
    output_dir: str,
    time_limit_seconds: float | None = None,
) -> DataFrame:
    """Run each ``query_id, sql_text`` on the analyst views, write its result as CSV, and return the outcome log.

    Each statement runs as a separate Spark job, so this suits a manually maintained list, not a table that grows
    with the data. Registers ``daily_detail`` and ``kpi_summary`` from ``views`` as temporary views.

    There is no timeout by default. With one, statements run sequentially so they don't compete for resources.
    """
    spark = saved_queries.sparkSession
    for name in ANALYST_VIEWS:
        views[name].createOrReplaceTempView(name)
    release = begin_release(spark, output_dir)
    queries = saved_queries.selectExpr("query_id", "sql_text").collect()
    jobs = [
        partial(_execute_saved_query, query, release, time_limit_seconds)
        for query in queries
    ]
    outcomes = (
        [job() for job in jobs] if time_limit_seconds else run_concurrently(spark, jobs)
    )
    outcome_log = release.write(
        "outcomes", create_literal_table(spark, outcomes, OUTCOME_SCHEMA)
    )
    release.publish()
    return outcome_log
