"""Incrementally load batches of raw rows into the clean ad table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.cleaning.copies import ROW_KEY, ROW_KEY_SCHEMA, with_row_key
from adtally.cleaning.outliers import EITHER_FLAG, OUTLIER_FLAGS, Baseline
from adtally.cleaning.rows import CAMPAIGNS_CLEAN_SCHEMA, clean_ad_rows
from adtally.functions.calendar import date_literal
from adtally.incremental.batches import (
    month_predicate,
    count_rows_by_month,
    find_redelivered_rows,
    write_by_month,
)
from adtally.operators.frames import create_literal_table, union_all
from adtally.session import run_concurrently
from adtally.sources.batch_log import Batch, BatchLog
from adtally.sources.feeds import ADS, RECEIVED_AT
from adtally.sources.keyed_table import KeyedTable

FLAG_COUNTS = {
    "unusual_spend_rows": "is_unusual_spend",
    "unusual_cpc_rows": "is_unusual_cpc",
}
LOG_SCHEMA = """batch_start date, raw_rows bigint, inserted_rows bigint, late_rows bigint, table_rows bigint,
    unusual_spend_rows bigint, unusual_cpc_rows bigint"""


@dataclass(frozen=True)
class IncrementalAdLoader:
    """Maintains a stored table equal to ``clean_campaigns`` applied to all rows received so far.

    Rows are append-only because only their outlier flags can change. The flags are stored in a separate
    table keyed by row key, and each batch upserts only those that changed.
    """

    spark: SparkSession
    folder: str

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.folder)

    @property
    def _flags(self) -> KeyedTable:
        return KeyedTable(
            self._log,
            f"{ROW_KEY_SCHEMA}, is_unusual_spend int, is_unusual_cpc int",
            ROW_KEY,
        )

    def _rows(self) -> DataFrame:
        schema = f"{CAMPAIGNS_CLEAN_SCHEMA}, {ROW_KEY_SCHEMA}, month_start date"
        return self._log.read("inserted", schema).drop(*OUTLIER_FLAGS)

    def read(self) -> DataFrame:
        flagged = self._rows().join(
            self._flags.read().filter(EITHER_FLAG), list(ROW_KEY), "left"
        )
        return flagged.fillna(0, list(OUTLIER_FLAGS)).drop(*ROW_KEY, "month_start")

    def log(self) -> DataFrame:
        """Return one row per period with its load counts and the table's row and flag counts after its last batch."""
        entries_by_period = {
            batch.entry["log"]["batch_start"]: batch.entry["log"]
            for batch in self._log.batches()
        }
        return create_literal_table(
            self.spark, list(entries_by_period.values()), LOG_SCHEMA
        )

    def _new_receipts(self, raw: DataFrame, period_batches: list[Batch]) -> DataFrame:
        """Hash each raw row with its arrival time, excluding hashes recorded by the period's previous batches."""
        receipts = with_row_key(raw).selectExpr(
            f"xxhash64({', '.join(ROW_KEY)}, {RECEIVED_AT}) AS receipt"
        )
        existing_receipts = self._log.read("receipts", "receipt bigint", period_batches)
        return receipts.exceptAll(existing_receipts) if period_batches else receipts

    def apply(self, raw: DataFrame, batch_start: date) -> None:
        """Insert a batch's new rows and refresh the outlier flags.

        A period may be reloaded with additional or different rows; a reload is skipped only if it has nothing new.
        Existing rows are never cleaned again: the feed's mean and standard deviation are merged from stored moments.
        """
        previous_batches = self._log.batches()
        period_batches = [
            batch
            for batch in previous_batches
            if batch.entry["log"]["batch_start"] == str(batch_start)
        ]
        receipts = self._new_receipts(raw, period_batches)
        if period_batches and receipts.isEmpty():
            return
        batch, stored = self._log.begin(), self._rows()
        months = count_rows_by_month(raw, ADS)
        new_rows = clean_ad_rows(raw, keep=ROW_KEY).selectExpr(
            "*", "trunc(date, 'month') AS month_start"
        )
        if previous_batches:
            existing_rows = stored.filter(month_predicate(months)).withColumnRenamed(
                "date", "date_id"
            )
            new_rows = new_rows.join(
                find_redelivered_rows(existing_rows, raw, ADS),
                list(ROW_KEY),
                "left_anti",
            )
        inserted, raw_count = run_concurrently(
            self.spark,
            [
                lambda: write_by_month(batch, "inserted", new_rows, months),
                lambda: batch.write("receipts", receipts).count(),
            ],
        )
        stats = inserted.selectExpr(
            *Baseline.aggregates(), f"count_if(date < {date_literal(batch_start)})"
        ).first()
        old_baseline = (
            Baseline.from_values(previous_batches[-1].entry["baseline"])
            if previous_batches
            else Baseline()
        )
        new_baseline = old_baseline.merge(Baseline.from_values(stats))

        old_flag_exprs = (
            f"{old_baseline.flag(flag)} AS {flag}_before" for flag in OUTLIER_FLAGS
        )
        all_rows = new_baseline.add_flags(
            union_all([stored.selectExpr("*", *old_flag_exprs), inserted])
        )
        changed = all_rows.filter(
            " OR ".join(
                f"{flag} <> coalesce({flag}_before, 0)" for flag in OUTLIER_FLAGS
            )
        )
        flag_counts = all_rows.selectExpr(
            *(f"count_if({flag} = 1) AS {alias}" for alias, flag in FLAG_COUNTS.items())
        ).first()
        counts = {
            "raw_rows": raw_count,
            "inserted_rows": new_baseline.rows - old_baseline.rows,
            "late_rows": stats[-1],
        }
        if period_batches:
            counts = {
                name: count + period_batches[-1].entry["log"][name]
                for name, count in counts.items()
            }
        entry = {
            "batch_start": batch_start,
            **counts,
            "table_rows": new_baseline.rows,
            **flag_counts.asDict(),
        }
        self._flags.upsert(
            changed.select(*ROW_KEY, *OUTLIER_FLAGS),
            batch,
            baseline=new_baseline._asdict(),
            log=entry,
        )
