"""Query assistant jobs that run on the logs and exports in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.assistant import chat, saved_queries
from adtally.assistant.conversation import Conversation
from adtally.operators.frames import union_all
from adtally.reports import views
from adtally.session import run_concurrently
from adtally.sources.feeds import STORE, read_input
from adtally.sources.scratch import pin, create_scratch_folder, stage
from adtally.warehouse.rows import (
    read_ads_and_daily_sales,
    read_flagged_ads,
    read_sales,
)

DEFAULT_QUESTIONS = (
    "Which campaigns with TOF in the name had ROAS above 2 from 2026-01-01 to 2026-01-31?",
    "Which of those campaigns had the highest spend?",
    "What was its CPC?",
    "Break that down by region",
    "Store revenue by region in March 2026",
    "Spend by week in March 2026",
    "Month-over-month spend change for Quorvexa Living",
)


def _load_ads_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    loaders = [
        lambda: read_flagged_ads(spark, data_dir),
        lambda: stage(read_sales(spark, data_dir, STORE.labels)),
    ]
    return views.ads_and_sales(*run_concurrently(spark, loaders))


def chat_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged question with the recent history and previous answer needed to resolve follow-ups."""
    return chat.chat_context(read_input(spark, data_dir, "chat_messages"))


def run_saved_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run saved, untrusted SQL on the two analyst views, read-only and with a row limit, and log each outcome."""
    ads, daily_sales = read_ads_and_daily_sales(spark, data_dir)
    analyst_views = {
        "daily_detail": views.daily_detail(ads, daily_sales),
        "kpi_summary": pin(views.kpi_summary(ads, daily_sales)),
    }
    queries_df = read_input(spark, data_dir, "saved_queries")
    return saved_queries.run_saved_queries(
        queries_df, analyst_views, output_dir or create_scratch_folder(spark, "results")
    )
