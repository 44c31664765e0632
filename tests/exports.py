"""Small test datasets. All rows and their data quality issues are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adtally.operators.frames import create_literal_table
from adtally.sources.feeds import ADS, STORE, Feed

DEFAULT_RECEIVED_AT = datetime(2026, 3, 20, 6)
_EXTRA_COLUMNS = {
    ADS: [("ad_id", pa.int64()), ("ad_set_name", pa.string())],
    STORE: [("product_title", pa.string())],
}


def make_ad(
    brand="Brand A",
    day="01-01-2026",
    name="tof_sale",
    status="ACTIVE",
    country="India",
    spend="100",
    impressions="1000",
    clicks="10",
    purchases="2",
    value="300",
    ad_id=None,
    received=DEFAULT_RECEIVED_AT,
) -> tuple:
    return (
        brand,
        day,
        name,
        status,
        country,
        spend,
        impressions,
        clicks,
        purchases,
        value,
        ad_id,
        None,
        received,
    )


def make_order(
    brand="Brand A",
    day="01-01-2026",
    order_id="1001.0",
    channel="online store",
    country="India",
    sales="500",
    returns="50",
    orders="1",
    received=DEFAULT_RECEIVED_AT,
) -> tuple:
    return (
        brand,
        day,
        order_id,
        channel,
        country,
        sales,
        returns,
        orders,
        None,
        received,
    )


EXAMPLE_ADS = [
    make_ad(),
    make_ad(),
    make_ad(
        " brand a ",
        "01-01-2026",
        "TOF_SALE",
        "active",
        "INDIA",
        "-50",
        "500",
        "5",
        None,
        "25",
    ),
    make_ad(
        "Brand A", "01-01-2026", "bof", "PAUSED", "Canada", "40", "0", "0", "0", "0"
    ),
    make_ad("Brand B", "NAN", "mof", "ACTIVE", "Qatar", "10", "100", "1", "0", "0"),
    make_ad(
        "Brand B", "31-02-2026", "mof", "ACTIVE", "Qatar", "10", "100", "1", "0", "0"
    ),
    make_ad(
        "Brand B", "05-01-2026", " n/a ", None, "none", "junk", "200", "4", "1", "80"
    ),
    make_ad(
        "Brand A",
        "15-03-2026",
        "tof_sale",
        "ACTIVE",
        "India",
        "60",
        "600",
        "6",
        "1",
        "120",
    ),
    make_ad(
        "Brand B",
        "02-02-2026",
        "mof",
        "ACTIVE",
        "Qatar",
        "5000",
        "10000",
        "50",
        "5",
        "15000",
    ),
]
EXAMPLE_ORDERS = [
    make_order(),
    make_order(),
    make_order("Brand A", "01-01-2026", None, "Social", "Canada", "-200", None, "1"),
    make_order("Brand B", "03-01-2026", "1003", None, "Qatar", "100", "150", "0"),
    make_order("Brand B", None, "1004", "Social", "Qatar", "70", "0", "1"),
]


def make_edge_case_rows(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate ads and orders with ties, rounding midpoints, unusual labels and extreme dates.

    A third of the ads are duplicates of a single row.
    """
    pick = random.Random(seed).choice
    labels = [
        None,
        "a",
        "A ",
        "b",
        "'q\\",
        "🔥",
        "\uffee",
        "x\r\ny",
        "=",
        "unknown",
        '"',
    ]
    numbers = [
        None,
        "0",
        "-0",
        "1",
        "2",
        "0.1",
        "0.2",
        "0.3",
        "1.005",
        "2.675",
        "200",
        "-3",
        "x",
        "1e2",
        "0.0001",
    ]
    days = [
        f"{day_num}-{month}-{year}"
        for day_num in range(1, 32)
        for month in (1, 2, 12)
        for year in (2025, 2026)
    ]
    days += ["NAN", None, "1-1-0226", "31-12-2999"]
    times = [
        datetime(2025, month, day_num, hour)
        for month in (3, 7)
        for day_num in (1, 31)
        for hour in (0, 23)
    ]
    ids = [None, "12", "12.0", " 1.2e1", "#a", "-0.3", "7"]

    def sample(values: list, count: int) -> list:
        return [pick(values) for _ in range(count)]

    ads = [
        make_ad(
            pick(labels),
            pick(days),
            *sample(labels, 3),
            *sample(numbers, 5),
            pick([None, *range(400)]),
            pick(times),
        )
        for _ in range(1000)
    ]
    orders = [
        make_order(
            pick(labels), pick(days), pick(ids), *sample(labels, 2), *sample(numbers, 3)
        )
        for _ in range(600)
    ]
    duplicates = [
        (*row[:-1], pick(times)) for row in [*sample(ads, 100), *[make_ad()] * 550]
    ]
    return ads + duplicates, orders + sample(orders, 50)


def write_rows(path: Path, feed: Feed, rows: Sequence[tuple]) -> None:
    raw_fields = [(name, pa.string()) for name in feed.raw_columns]
    schema = pa.schema(
        [*raw_fields, *_EXTRA_COLUMNS[feed], ("received_at", pa.timestamp("us"))]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_exports(
    data_dir: Path, ads: Sequence[tuple] = (), orders: Sequence[tuple] = ()
) -> str:
    """Write raw ad and order rows as Parquet exports in ``data_dir`` and return its path."""
    for feed, rows in ((ADS, ads), (STORE, orders)):
        write_rows(data_dir / f"{feed.table}.parquet", feed, rows)
    return str(data_dir)


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(",")]
    return create_literal_table(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def day(month: int, day_of_month: int = 1) -> date:
    return date(2026, month, day_of_month)
