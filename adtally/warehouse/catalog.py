"""Read access to a persisted warehouse: its tables, report inputs and six views."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from adtally.cleaning.outliers import OUTLIER_FLAGS, Baseline
from adtally.cleaning.rows import AD_METRICS_SCHEMA
from adtally.operators.joins import JoinFigures
from adtally.reports import views
from adtally.sources.batch_log import Batch, BatchLog
from adtally.sources.releases import Release, get_current_release
from adtally.warehouse.checks import Tables
from adtally.warehouse.star import CAMPAIGN_LABELS

_CAMPAIGN_LABELS_SCHEMA = ", ".join(f"{label} string" for label in CAMPAIGN_LABELS)
STORED_SCHEMAS = {
    "dim_date": "date_id date, day_of_week int, week int, month int, month_name string, quarter int, year int",
    "dim_campaign": f"campaign_id bigint, {_CAMPAIGN_LABELS_SCHEMA}",
    "dim_channel": "channel_id bigint, brand string, sales_channel string",
    "fact_campaign_performance": f"""perf_id bigint, date_id date, campaign_id bigint, {AD_METRICS_SCHEMA},
        {_CAMPAIGN_LABELS_SCHEMA}, month_start date""",
    "fact_sales": """sale_id bigint, date_id date, channel_id bigint, order_id string, brand string, region string,
        total_sales_inr double, returns_inr double, total_orders double, net_revenue_inr double,
        sales_channel string, month_start date""",
    "sales_by_brand_day": """date_id date, brand string, total_sales_inr double, returns_inr double,
        net_revenue_inr double, total_orders double, avg_order_value_inr double""",
}


@dataclass(frozen=True)
class Warehouse:
    """A snapshot of the star schema. ``read`` loads a stored table by name.

    Fact tables are denormalized to store labels alongside keys. Repeated labels compress well in Parquet, whereas
    the campaign dimension grows with the data, so joining it would shuffle the fact table in every report.
    """

    read: Callable[[str], DataFrame]
    sales_join: JoinFigures | None = None

    @classmethod
    def of_release(
        cls, release: Release, sales_join: JoinFigures | None = None
    ) -> "Warehouse":
        return cls(lambda table: release.read(table, STORED_SCHEMAS[table]), sales_join)

    @classmethod
    def of_batches(
        cls,
        batches: Sequence[Batch],
        baseline: Baseline,
        sales_join: JoinFigures | None = None,
    ) -> "Warehouse":
        """Create a snapshot from appended batches, flagging outliers against the ``baseline`` of all their ad rows."""
        batch_log = BatchLog(batches[-1].spark, batches[-1].folder)

        def read_table(table: str) -> DataFrame:
            df = batch_log.read(table, STORED_SCHEMAS[table], batches)
            if table == "fact_campaign_performance":
                return df.withColumns(
                    {flag: expr(baseline.flag(flag)) for flag in OUTLIER_FLAGS}
                )
            return views.sales_by_brand_day(df) if table == "sales_by_brand_day" else df

        return cls(read_table, sales_join)

    @cached_property
    def ads(self) -> DataFrame:
        return self.read("fact_campaign_performance")

    @cached_property
    def sales(self) -> DataFrame:
        return self.read("fact_sales")

    @cached_property
    def daily_sales(self) -> DataFrame:
        """Sales totals per brand and day, which three of the views join to ad rows."""
        return self.read("sales_by_brand_day")

    @cached_property
    def tables(self) -> Tables:
        return {
            **{
                name: self.read(name)
                for name in ("dim_date", "dim_campaign", "dim_channel")
            },
            "fact_campaign_performance": self.ads.drop(*CAMPAIGN_LABELS, "month_start"),
            "fact_sales": self.sales.drop("sales_channel", "month_start"),
        }

    @cached_property
    def views(self) -> Tables:
        return {
            "monthly_performance": views.monthly_performance(
                self.ads, self.daily_sales
            ),
            "campaign_performance": views.campaign_performance(self.ads),
            "region_performance": views.region_performance(self.ads),
            "channel_performance": views.channel_performance(self.sales),
            "daily_detail": views.daily_detail(
                self.ads, self.daily_sales, self.sales_join
            ),
            "kpi_summary": views.kpi_summary(self.ads, self.daily_sales),
        }

    def register(self) -> None:
        """Register the five tables, six views and ``ads_and_sales`` as temp views, without triggering a Spark job."""
        ads_and_sales = views.ads_and_sales(self.ads, self.sales)
        for name, df in {
            **self.tables,
            **self.views,
            "ads_and_sales": ads_and_sales,
        }.items():
            df.createOrReplaceTempView(name)


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open the latest snapshot in ``warehouse_dir``, built or loaded by any session. Later writes don't affect it."""
    if batches := BatchLog(spark, warehouse_dir).batches():
        entry = batches[-1].entry
        return Warehouse.of_batches(
            batches,
            Baseline.from_values(entry["baseline"]),
            JoinFigures(*entry["sales_join"]),
        )
    release = get_current_release(spark, warehouse_dir)
    return Warehouse.of_release(release, JoinFigures(*release.details()["sales_join"]))
