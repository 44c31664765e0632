"""Schemas of the ad and store exports: column names, CSV headers and field types."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession

RECEIVED_AT = "received_at"


class FieldKind(Enum):
    """A field's logical type, which determines how its text is parsed."""

    LABEL = auto()
    DATE = auto()
    NUMBER = auto()
    ORDER_ID = auto()


@dataclass(frozen=True)
class Field:
    """A required field, mapping a CSV header to its raw and clean column names."""

    header: str
    raw: str
    clean: str
    kind: FieldKind


@dataclass(frozen=True)
class Feed:
    """The schema of an export. ``spare_columns`` are not cleaned, but are compared during deduplication."""

    name: str
    table: str
    fields: tuple[Field, ...]
    spare_columns: str
    other_date_formats: tuple[str, ...] = ()

    def of_kind(self, kind: FieldKind) -> list[Field]:
        return [field for field in self.fields if field.kind is kind]

    @property
    def texts(self) -> list[Field]:
        return self.of_kind(FieldKind.LABEL) + self.of_kind(FieldKind.ORDER_ID)

    def with_texts(self, columns: Collection[str] | None) -> "Feed":
        """Return a copy with label and ID fields pruned to ``columns``, so cleaning won't read or shuffle the rest."""
        excluded_fields = (
            []
            if columns is None
            else [field for field in self.texts if field.clean not in columns]
        )
        return replace(
            self,
            fields=tuple(
                field for field in self.fields if field not in excluded_fields
            ),
        )

    @property
    def raw_columns(self) -> list[str]:
        return [field.raw for field in self.fields]

    @property
    def labels(self) -> list[str]:
        return [field.clean for field in self.of_kind(FieldKind.LABEL)]

    @property
    def numbers(self) -> list[str]:
        return [field.clean for field in self.of_kind(FieldKind.NUMBER)]

    @property
    def raw_schema(self) -> str:
        columns_ddl = ", ".join(f"{column} string" for column in self.raw_columns)
        return f"{columns_ddl}, {self.spare_columns}, {RECEIVED_AT} timestamp_ntz"


# Headers match those exported by the ad platform and the store.
ADS = Feed(
    name="ads",
    table="ad_export",
    fields=(
        Field("Data Source name", "data_source_name", "brand", FieldKind.LABEL),
        Field("Date", "report_date", "date", FieldKind.DATE),
        Field("Campaign Name", "campaign_name", "campaign_name", FieldKind.LABEL),
        Field(
            "Campaign Effective Status",
            "campaign_effective_status",
            "status",
            FieldKind.LABEL,
        ),
        Field("Country Funnel", "country_funnel", "region", FieldKind.LABEL),
        Field("Amount Spent (INR)", "amount_spent_inr", "spend_inr", FieldKind.NUMBER),
        Field("Impressions", "impressions", "impressions", FieldKind.NUMBER),
        Field("Clicks (all)", "clicks_all", "clicks", FieldKind.NUMBER),
        Field("Purchases", "purchases", "purchases", FieldKind.NUMBER),
        Field(
            "Purchases Conversion Value (INR)",
            "purchases_conversion_value_inr",
            "conversion_value_inr",
            FieldKind.NUMBER,
        ),
    ),
    spare_columns="ad_id bigint, ad_set_name string",
)

STORE = Feed(
    name="store",
    table="order_export",
    fields=(
        Field("Data Source name", "data_source_name", "brand", FieldKind.LABEL),
        Field("Date", "report_date", "date", FieldKind.DATE),
        Field("Order ID", "order_id", "order_id", FieldKind.ORDER_ID),
        Field("Sales Channel", "sales_channel", "sales_channel", FieldKind.LABEL),
        Field("Country Funnel", "country_funnel", "region", FieldKind.LABEL),
        Field(
            "Total Sales (INR)", "total_sales_inr", "total_sales_inr", FieldKind.NUMBER
        ),
        Field("Returns (INR)", "returns_inr", "returns_inr", FieldKind.NUMBER),
        Field("Orders", "order_count", "total_orders", FieldKind.NUMBER),
    ),
    spare_columns="product_title string",
)

FEEDS = (ADS, STORE)


def require_columns(df: DataFrame, required: Iterable[str], source_name: str) -> None:
    """Fail fast with ``ValueError`` if ``df`` is missing a required column."""
    actual_columns = set(df.columns)
    missing_columns = [column for column in required if column not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks required columns: {', '.join(missing_columns)}"
        )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from the Parquet file or folder ``<table>.parquet`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a raw export, failing fast if a required column is missing."""
    raw_df = read_input(spark, data_dir, feed.table)
    require_columns(raw_df, feed.raw_columns, feed.table)
    return raw_df
