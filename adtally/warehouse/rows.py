"""The two input schemas used by all reports, and readers that produce them directly from the raw exports.

*Ad rows* are cleaned ad records and *sales rows* are cleaned store records with ``net_revenue_inr``. Both have
``date_id`` and ``month_start`` columns. A persisted ``Warehouse`` exposes the same rows as ``ads`` and
``sales``; use that when running more than one report on the same data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.cleaning.outliers import Baseline, flag_outliers
from adtally.cleaning.rows import (
    clean_ad_rows,
    clean_campaigns,
    clean_labels,
    clean_sales,
    parse_rows,
    get_outlier_ad_rows,
)
from adtally.functions.arithmetic import difference
from adtally.reports.views import sales_by_brand_day
from adtally.session import run_concurrently
from adtally.sources.feeds import ADS, STORE, Feed, read_feed
from adtally.sources.scratch import pin

_DATED_COLUMNS = (
    "date AS date_id",
    "trunc(date, 'month') AS month_start",
    "* EXCEPT (date)",
)


def as_ad_rows(campaigns_clean: DataFrame) -> DataFrame:
    return campaigns_clean.selectExpr(*_DATED_COLUMNS)


def as_sales_rows(sales_clean: DataFrame) -> DataFrame:
    return sales_clean.selectExpr(
        *_DATED_COLUMNS,
        f"{difference('total_sales_inr', 'returns_inr')} AS net_revenue_inr",
    )


def read_ads(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Lazily read ad rows without outlier flags, cleaning only the metrics used and ``labels`` (default: all)."""
    return as_ad_rows(
        clean_ad_rows(read_feed(spark, data_dir, ADS), keep, ADS.with_texts(labels))
    )


def read_flagged_ads(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read ad rows with outlier flags. The rows are staged, so pass ``columns`` if only some are needed."""
    if columns is None:
        return as_ad_rows(clean_campaigns(read_feed(spark, data_dir, ADS)))
    return flag_outliers(read_ads(spark, data_dir, columns).select(*columns or "*"))


def read_outlier_ads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Baseline]:
    """Return the ad rows flagged as outliers and the feed-wide baseline used to detect them."""
    raw_df = read_feed(spark, data_dir, ADS)
    baseline = Baseline.of(clean_ad_rows(raw_df))
    return as_ad_rows(get_outlier_ad_rows(raw_df, baseline)), baseline


def read_sales(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Lazily read sales rows, including the order ID and all labels unless ``labels`` is given."""
    return as_sales_rows(
        clean_sales(read_feed(spark, data_dir, STORE), keep, STORE.with_texts(labels))
    )


def read_ads_and_daily_sales(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the two inputs of the analyst views: flagged ad rows and materialized daily sales totals."""
    daily_sales = sales_by_brand_day(read_sales(spark, data_dir, ["brand"]))
    return run_concurrently(
        spark, [lambda: read_flagged_ads(spark, data_dir), lambda: pin(daily_sales)]
    )


def read_labels(
    spark: SparkSession, data_dir: str, feed: Feed, *labels: str
) -> DataFrame:
    """Read a feed's label combinations. Much cheaper than full rows for reports that need no counts or sums."""
    return clean_labels(read_feed(spark, data_dir, feed), feed, labels)


def labels_by_day(raw_df: DataFrame, feed: Feed, *labels: str) -> DataFrame:
    """Return the cleaned label combinations in ``raw_df`` for each ``date_id``."""
    return clean_labels(raw_df, feed, ["date", *labels]).selectExpr(*_DATED_COLUMNS)


def read_labels_by_day(
    spark: SparkSession, data_dir: str, feed: Feed, *labels: str
) -> DataFrame:
    """Like ``read_labels``, but include the dates on which each combination occurs."""
    return labels_by_day(read_feed(spark, data_dir, feed), feed, *labels)


def read_with_duplicates(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read rows with a valid date, cleaning labels and IDs. Skips deduplication, so no shuffle is needed."""
    return (
        parse_rows(read_feed(spark, data_dir, feed), feed)
        .filter("date IS NOT NULL")
        .selectExpr(*_DATED_COLUMNS)
    )
