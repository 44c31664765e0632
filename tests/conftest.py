"""Shared Spark session and test data fixtures."""

import os
from contextlib import ExitStack

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from adtally.session import changed_settings, get_session
from adtally.sources.releases import Release
from adtally.sources.scratch import pin
from adtally.warehouse.rows import read_flagged_ads, read_sales
from tests.exports import EXAMPLE_ADS, EXAMPLE_ORDERS, write_exports

TEST_SETTINGS = {
    "spark.master": "local[4]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
}


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def with_settings(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(with_settings) -> None:
    """Exercise large-data code paths on small inputs by using multiple partitions and disabling broadcasts."""
    with_settings(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.adtally.broadcastBytes": 0,
        }
    )


@pytest.fixture
def with_large_months(monkeypatch) -> None:
    """Lower the large-month threshold to three rows."""
    monkeypatch.setattr("adtally.operators.months.LEAST_ROWS_OF_LARGE_MONTH", 3)


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame passed to ``Release.write`` for each table, preserving its query plan."""
    tables, original_write = {}, Release.write

    def record_write(release, table, df, *args):
        tables[table] = df
        return original_write(release, table, df, *args)

    monkeypatch.setattr(Release, "write", record_write)
    return tables


@pytest.fixture
def count_reads(spark):
    """Return a function that instruments a DataFrame with an accumulator counting the rows read."""

    def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return with_read_counter


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("worked"), EXAMPLE_ADS, EXAMPLE_ORDERS)


@pytest.fixture(scope="session")
def worked_ads(spark, worked_dir) -> DataFrame:
    return read_flagged_ads(spark, worked_dir)


@pytest.fixture(scope="session")
def worked_sales(spark, worked_dir) -> DataFrame:
    return pin(read_sales(spark, worked_dir))
