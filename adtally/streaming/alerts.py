"""Streaming anomaly alerts. Each row is scored only against data received before its arrival date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from adtally.cleaning.copies import ROW_KEY
from adtally.cleaning.outliers import (
    EITHER_FLAG,
    OUTLIER_FLAGS,
    OUTLIER_Z_THRESHOLD,
    Baseline,
)
from adtally.cleaning.rows import repair_ads
from adtally.functions.arithmetic import exceeds_threshold, z_score
from adtally.functions.cells import label
from adtally.operators.frames import aggregate, create_literal_table, union_all
from adtally.sources.feeds import ADS, RECEIVED_AT
from adtally.streaming.first_copies import first_copies
from adtally.streaming.job import UpsertJob

ALERT_COLUMNS = ("date_id", "brand", "campaign_name", "region", "spend_inr", "cpc_inr")

# Labels don't affect detection and are the most expensive to clean, so pass them through raw and clean only alert rows.
_RAW_LABELS_STRUCT = (
    f"struct({', '.join(f'{field.raw} AS {field.clean}' for field in ADS.texts)})"
)


class AnomalyAlerts(UpsertJob):
    """Flag rows whose spend or cost per click is an outlier relative to cleaned rows from all earlier arrival dates.

    Files must land in arrival date order, though a date may span batches. A batch with rows older than the latest
    processed date fails the job, since alerts would be missed. Baseline statistics for the latest date and for all
    earlier dates are committed with each batch's alerts, so state and output stay consistent after a restart.
    """

    feeds = (ADS,)
    schema = """arrival_date date, date_id date, brand string, campaign_name string, region string,
        spend_inr double, cpc_inr double, is_unusual_spend int, is_unusual_cpc int"""
    keys = ()

    def _changes(self) -> DataFrame:
        # Deduplication keeps an arbitrary row among duplicates in a batch, so emit every duplicate's
        # arrival date and select the earliest when the batch is written.
        passthrough_columns = [*ROW_KEY, RECEIVED_AT]
        parsed_df = self._parsed(
            ADS, [*passthrough_columns, f"{_RAW_LABELS_STRUCT} AS written"]
        ).drop(*ADS.labels)
        ads = repair_ads(
            parsed_df.select("*", "written.*"), passthrough_columns
        ).withColumnRenamed("date", "date_id")
        arrival_dates = ads.selectExpr(*ROW_KEY, f"date({RECEIVED_AT}) AS arrival_date")
        return union_all([first_copies(ads, ALERT_COLUMNS), arrival_dates])

    def _known_days(self) -> dict[str, Baseline]:
        latest_commit = self._table.log.latest()
        daily_stats = latest_commit.entry["days"] if latest_commit else {}
        return {
            day: Baseline.from_values(moments) for day, moments in daily_stats.items()
        }

    def _baselines(
        self, changes: DataFrame, daily_stats: dict[str, Baseline]
    ) -> DataFrame:
        """Return one row per arrival date, with each metric's mean and standard deviation over all earlier dates."""
        rows, baseline = [], Baseline()
        for day in sorted(daily_stats):
            prior_stats = {
                f"{name}_before": [stats.mean, stats.deviation]
                for name, stats in baseline._asdict().items()
            }
            rows.append({"arrival_date": day, **prior_stats})
            baseline = baseline.merge(daily_stats[day])
        schema = "arrival_date date, spend_inr_before array<double>, cpc_inr_before array<double>"
        return create_literal_table(changes.sparkSession, rows, schema)

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        merged_df = aggregate(
            changes,
            ROW_KEY,
            *(f"min({name}) AS {name}" for name in ("arrival_date", *ALERT_COLUMNS)),
        )
        batch_df = merged_df.drop(*ROW_KEY).persist()
        try:
            daily_stats = self._known_days()
            last_processed_day = max(daily_stats, default="")
            for row in aggregate(
                batch_df, ["arrival_date"], *Baseline.aggregates()
            ).collect():
                if (day := str(row.arrival_date)) < last_processed_day:
                    raise ValueError(
                        f"rows that arrived on {day} were delivered after those of {last_processed_day}"
                    )
                daily_stats[day] = daily_stats.get(day, Baseline()).merge(
                    Baseline.from_values(row)
                )
            flag_exprs = (
                f"int({exceeds_threshold(z_score(column, f'{column}_before[0]', f'{column}_before[1]'), OUTLIER_Z_THRESHOLD)}) AS {flag}"
                for flag, column in OUTLIER_FLAGS.items()
            )
            valid_df = batch_df.filter("date_id IS NOT NULL")
            joined_df = valid_df.join(
                broadcast(self._baselines(changes, daily_stats)), "arrival_date"
            )
            columns = (
                f"{label(name)} AS {name}" if name in ADS.labels else name
                for name in batch_df.columns
            )
            alerts = joined_df.selectExpr(*columns, *flag_exprs).filter(EITHER_FLAG)
            self._table.upsert(
                alerts, batch_id=batch_id, days=_compact_closed_days(daily_stats)
            )
        finally:
            batch_df.unpersist()


def _compact_closed_days(daily_stats: dict[str, Baseline]) -> dict[str, dict]:
    """Merge older statistics into the second-latest date's entry, since only the latest date can still receive rows."""
    while len(daily_stats) > 2:
        oldest_day, next_day = sorted(daily_stats)[:2]
        daily_stats[next_day] = daily_stats.pop(oldest_day).merge(daily_stats[next_day])
    return {day: baseline._asdict() for day, baseline in daily_stats.items()}
