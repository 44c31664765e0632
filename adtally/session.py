"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SPLITS_SETTING = "spark.sql.files.minPartitionNum"
ROWS_PER_TASK = 500_000
CONCURRENT_JOBS = 8


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("adtally")
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_rows_per_task(*tables: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise scan and shuffle parallelism to cap tasks at about ``ROWS_PER_TASK`` rows of a stored table.

    Spark sizes tasks by compressed bytes, but a row held for aggregation takes roughly 20 times its Parquet size.
    This changes session-wide settings, so enter it around concurrent jobs, not inside them.
    """
    spark = tables[0].sparkSession
    num_tasks = max(table.count() for table in tables) // ROWS_PER_TASK + 1
    current_settings = {
        PARTITIONS_SETTING: get_shuffle_partitions(spark),
        SPLITS_SETTING: int(
            spark.conf.get(SPLITS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        ),
    }
    return changed_settings(
        spark,
        {
            name: num_tasks
            for name, count in current_settings.items()
            if count < num_tasks
        },
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
