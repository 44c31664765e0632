"""Campaign dimension with stable surrogate keys. A full rebuild would reassign them whenever a campaign is added."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.calendar import date_literal
from adtally.operators.frames import aggregate
from adtally.operators.ordering import number_rows
from adtally.sources.batch_log import BatchLog
from adtally.sources.keyed_table import KeyedTable
from adtally.warehouse.star import CAMPAIGN_KEY_ORDER, CAMPAIGN_LABELS

SCHEMA = """campaign_id bigint, brand string, campaign_name string, status string, region string,
    first_batch date, first_seen_date date, last_seen_date date"""


@dataclass(frozen=True)
class CampaignDimension:
    """A stored dimension table in which a ``campaign_id`` never changes once assigned."""

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(BatchLog(self.spark, self.folder), SCHEMA, CAMPAIGN_LABELS)

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, ads: DataFrame, batch_start: date) -> None:
        """Assign the next available ids to new campaigns in label order, and extend existing campaigns' date ranges.

        A period may be reloaded with additional rows. Nothing is written if the batch contains no changes.
        """
        table = self._table
        next_id = (
            table.versions().selectExpr("coalesce(max(campaign_id), 0) + 1").first()[0]
        )
        changed = (
            aggregate(
                ads,
                CAMPAIGN_LABELS,
                "min(date_id) AS first_date",
                "max(date_id) AS last_date",
            )
            .join(table.read(), list(CAMPAIGN_LABELS), "left")
            .filter(
                "campaign_id IS NULL OR first_date < first_seen_date OR last_date > last_seen_date"
            )
        )
        # Nulls sort first, so new campaigns get the lowest row numbers.
        numbered = number_rows(
            changed, ["campaign_id", *CAMPAIGN_KEY_ORDER], "free_id", start=next_id
        )
        if numbered.isEmpty():
            return
        table.upsert(
            numbered.selectExpr(
                "coalesce(campaign_id, free_id) AS campaign_id",
                *CAMPAIGN_LABELS,
                f"coalesce(first_batch, {date_literal(batch_start)}) AS first_batch",
                "least(first_seen_date, first_date) AS first_seen_date",
                "greatest(last_seen_date, last_date) AS last_seen_date",
            )
        )
