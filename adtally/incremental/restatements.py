"""Track the latest version per ad and day. The platform restates results, so summing all versions double-counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adtally.cleaning.copies import ROW_KEY, ROW_KEY_SCHEMA
from adtally.cleaning.rows import clean_ad_rows
from adtally.functions.arithmetic import ratio, total
from adtally.functions.calendar import calendar_columns
from adtally.incremental.batches import (
    parse_dated_rows,
    collect_distinct_days,
    month_predicate,
    count_rows_by_month,
    filter_to_matching_days,
    find_redelivered_rows,
    stage_by_day,
    write_by_month,
)
from adtally.operators.frames import aggregate, union_all
from adtally.operators.joins import broadcast_if_small
from adtally.reports.views import AD_MEASURES
from adtally.sources.batch_log import BatchLog
from adtally.sources.feeds import ADS
from adtally.sources.keyed_table import KeyedTable
from adtally.sources.scratch import pin
from adtally.warehouse.rows import as_ad_rows
from adtally.warehouse.star import CAMPAIGN_LABELS

AD_DAY_KEYS = ("ad_id", "date_id")
VERSION_COLUMNS = (
    *CAMPAIGN_LABELS,
    "spend_inr",
    "impressions",
    "clicks",
    "purchases",
    "conversion_value_inr",
    "arrived_at",
)
VERSION_SCHEMA = """ad_id bigint, date_id date, brand string, campaign_name string, status string, region string,
    spend_inr double, impressions double, clicks double, purchases double, conversion_value_inr double,
    arrived_at timestamp_ntz"""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_METRIC_COLUMNS = (
    "purchases",
    "conversion_value_inr",
    "spend_inr",
    "impressions",
    "clicks",
)

# Sort key whose minimum is the latest arrival. Ties are broken by highest metrics, then by labels in ascending order.
_PRECEDENCE = f"""struct(
    {_EPOCH} - arrived_at AS age,
    {", ".join(f"-{metric} AS {metric}" for metric in _METRIC_COLUMNS)},
    {", ".join(CAMPAIGN_LABELS)}
)"""


@dataclass(frozen=True)
class LatestAdDays:
    """A stored table with the latest row per ``ad_id`` and day, and the number of ``versions`` received for it."""

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            BatchLog(self.spark, self.folder),
            f"{VERSION_SCHEMA}, versions bigint",
            AD_DAY_KEYS,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _received(self) -> DataFrame:
        """Return all versions received so far. A version whose arrival time was corrected appears twice."""
        return self._table.log.read(
            "received", f"{VERSION_SCHEMA}, {ROW_KEY_SCHEMA}, month_start date"
        )

    def set_aside(self) -> DataFrame:
        """Return the rows that could not be merged because they have no ``ad_id``."""
        return _deduplicate_by_first_arrival(self._received().filter("ad_id IS NULL"))

    def apply(self, raw: DataFrame) -> None:
        """Merge a batch of raw rows. Batches may overlap or arrive out of order; a batch with no new data is a no-op.

        Duplicates keep their earliest arrival time, so a redelivered old version cannot supersede a newer one.
        """
        received = self._received()
        cleaned = as_ad_rows(
            clean_ad_rows(raw, keep=["ad_id", "arrived_at", *ROW_KEY])
        ).select(*received.columns)
        incoming = parse_dated_rows(stage_by_day(cleaned), ADS)
        months = count_rows_by_month(incoming, ADS)
        stored = received.filter(month_predicate(months))
        stored_days = collect_distinct_days(stored)
        if stored_days:
            incoming = _exclude_previously_seen(
                incoming,
                find_redelivered_rows(
                    stored, incoming, ADS, "arrived_at", days=stored_days
                ),
            )
        if incoming.isEmpty():
            return
        batch = self._table.log.begin()
        versions = write_by_month(batch, "received", incoming, months).filter(
            "ad_id IS NOT NULL"
        )
        if stored_days:
            versions = union_all(
                [
                    versions,
                    _get_competing_versions(
                        stored, filter_to_matching_days(versions, stored_days)
                    ),
                ]
            )
        self._table.upsert(resolve_versions(versions), batch)


def _get_competing_versions(stored: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Return the other stored versions that share an ad and day with the late-arriving rows."""
    late_keys = pin(late_rows.select(*AD_DAY_KEYS, *ROW_KEY))
    late_ad_days = broadcast_if_small(late_keys.select(*AD_DAY_KEYS).distinct())
    restated = filter_to_matching_days(stored, late_keys).join(
        late_ad_days, list(AD_DAY_KEYS), "left_semi"
    )
    # A stored version that is also in the batch had its arrival time corrected. Exclude it to avoid double-counting.
    return _deduplicate_by_first_arrival(
        restated.join(
            broadcast_if_small(late_keys.select(*ROW_KEY)), list(ROW_KEY), "left_anti"
        )
    )


def _exclude_previously_seen(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    join_conditions = [
        *(incoming[key] == stored[key] for key in ROW_KEY),
        stored.arrived_at <= incoming.arrived_at,
    ]
    return incoming.join(stored, join_conditions, "left_anti")


def _deduplicate_by_first_arrival(received: DataFrame) -> DataFrame:
    group_columns = received.drop("arrived_at", "month_start").columns
    return aggregate(received, group_columns, "min(arrived_at) AS arrived_at").drop(
        *ROW_KEY
    )


def resolve_versions(ads: DataFrame) -> DataFrame:
    """Return the latest version per ad and day. Expects deduplicated ad rows with ``ad_id`` and ``arrived_at``."""
    # The precedence struct encodes every version column, so it is the only payload sorted and shuffled.
    latest = aggregate(
        ads, AD_DAY_KEYS, f"min({_PRECEDENCE}) AS best", "count(*) AS versions"
    )
    exprs = {label: f"best.{label}" for label in CAMPAIGN_LABELS}
    exprs |= {metric: f"-best.{metric}" for metric in _METRIC_COLUMNS} | {
        "arrived_at": f"{_EPOCH} - best.age"
    }
    return latest.selectExpr(
        *AD_DAY_KEYS,
        *(f"{exprs[name]} AS {name}" for name in VERSION_COLUMNS),
        "versions",
    )


def restated_monthly_performance(ads: DataFrame) -> DataFrame:
    """Compute monthly ad totals by brand and region, both ``reported`` (all versions) and ``restated`` (latest only).

    Each version is grouped by its own labels, and rows without ``ad_id`` are never superseded. Scans ``ads`` twice.
    """
    combined = union_all(
        [
            ads.selectExpr("*", "true AS reported", "ad_id IS NULL AS restated"),
            resolve_versions(ads.filter("ad_id IS NOT NULL")).selectExpr(
                "*", "false AS reported", "true AS restated"
            ),
        ]
    )
    agg_exprs = []
    for basis in ("reported", "restated"):
        agg_exprs += [
            f"coalesce({total(measure, where=basis)}, 0d) AS {basis}_{measure}"
            for measure in AD_MEASURES
        ]
        agg_exprs.append(
            f"round({ratio(f'{basis}_conversion_value_inr', f'{basis}_spend_inr')}, 4) AS {basis}_roas"
        )
    return aggregate(
        combined,
        [*calendar_columns("year", "month"), "brand", "region"],
        "count_if(reported) AS reported_rows",
        "count_if(reported) - count_if(restated) AS superseded_rows",
        *agg_exprs,
    )
