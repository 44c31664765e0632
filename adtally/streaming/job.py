"""Base classes for streaming jobs, with checkpoint recovery and exactly-once micro-batch upserts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.cleaning.copies import ROW_KEY, with_row_key
from adtally.cleaning.rows import parse_rows, repair_ads, repair_sales
from adtally.session import (
    PARTITIONS_SETTING,
    changed_settings,
    is_local,
    get_shuffle_partitions,
)
from adtally.sources.batch_log import BatchLog
from adtally.sources.feeds import ADS, RECEIVED_AT, STORE, Feed
from adtally.sources.keyed_table import KeyedTable
from adtally.streaming.deliveries import Deliveries

# Duplicates can arrive arbitrarily late, so there is no watermark and the state is unbounded. RocksDB keeps it
# on disk instead of the heap, and checkpoints only what a batch changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_unset_state_settings(spark: SparkSession) -> dict[str, object]:
    """Return defaults for unset state store settings, plus a shuffle partition cap in local mode."""
    settings = {
        name: value
        for name, value in STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if is_local(spark):
        # Each partition commits its own state store per batch, so exceeding the local core count only adds overhead.
        settings[PARTITIONS_SETTING] = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
    return settings


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job from ``deliveries`` to a table in ``output_dir``. Resumes from its checkpoint on restart."""

    feeds: ClassVar[tuple[Feed, ...]]

    spark: SparkSession
    deliveries: Deliveries
    output_dir: str

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``1 minute``. By default, stop after available files."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer()
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
        )
        with changed_settings(self.spark, _get_unset_state_settings(self.spark)):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available files and return the output table."""
        self.start().awaitTermination()
        return self.read()

    def _parsed(self, feed: Feed, keep: Sequence[str]) -> DataFrame:
        parsed = parse_rows(
            with_row_key(self.deliveries.stream(self.spark, feed)), feed, keep
        )
        # explode blocks predicate pushdown, so filtering out null dates doesn't parse every date a second time.
        return parsed.selectExpr("* EXCEPT (date)", "explode(array(date)) AS date")

    def _clean_ads(self) -> DataFrame:
        """Return the cleaned ad stream with row keys, before deduplication."""
        keep = [*ROW_KEY, RECEIVED_AT]
        return repair_ads(self._parsed(ADS, keep), keep)

    def _clean_sales(self) -> DataFrame:
        """Return the cleaned sales stream with row keys, before deduplication."""
        return repair_sales(self._parsed(STORE, ROW_KEY), ROW_KEY)


class UpsertJob(StreamJob):
    """A streaming job that upserts changed rows into a keyed table."""

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    @abstractmethod
    def _changes(self) -> DataFrame: ...

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            BatchLog(self.spark, f"{self.output_dir}/table"), self.schema, self.keys
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self._table.upsert(changes, batch_id=batch_id)

    def _store_once(self, changes: DataFrame, batch_id: int) -> None:
        latest_batch = self._table.log.latest()
        if latest_batch and batch_id <= latest_batch.entry["batch_id"]:
            # Written but not checkpointed before a restart: the batch must still run to update the state store.
            changes.write.format("noop").mode("append").save()
        else:
            self._store(changes, batch_id)

    def _writer(self) -> DataStreamWriter:
        return (
            self._changes()
            .writeStream.outputMode("update")
            .foreachBatch(self._store_once)
        )
