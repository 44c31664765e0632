"""Store crawled pages in WARC archives, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, length, sha2, translate

from adtally.llm.runtime import checkpoint_to_storage
from adtally.llm.warc_source import read_warc, write_warc
from adtally.operators.frames import aggregate, union_all
from adtally.operators.joins import lookup_join

# The WARC 1.1 profile URI for revisits of an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    r"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _record_id_sql(page_id: str) -> str:
    """Build SQL for a name-based UUID, so a revisit can derive its response's record ID without a lookup."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    replacement = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return f"regexp_replace(md5(concat_ws(' ', {page_id}, content_hash)), '{pattern}', '{replacement}')"


def _base32_sha1(hex_digest: str) -> Column:
    chunks = ", ".join(
        f"lpad(conv(substr({hex_digest}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    return translate(expr(f"concat({chunks})"), BASE32_DIGITS, BASE32_ALPHABET)


def archive_pages(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, timestamped with ``date`` (default: now).

    Among identical payloads of at least ``min_revisit_bytes``, the largest ``page_id`` is written as a response and
    the rest as revisits. Null html becomes an empty payload, and a null url becomes ``about:blank``. A page without
    an ID is always a response, duplicate rows produce duplicate records, and other columns are ignored.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    hashed = payloads.withColumn("content_hash", sha2("payload", 256))
    hash_groups = aggregate(
        hashed.filter(length("payload") >= min_revisit_bytes),
        ["content_hash"],
        "max(page_id) AS response_id",
        "min(page_id) < max(page_id) AS is_repeated",
    )
    joined = lookup_join(
        hashed,
        checkpoint_to_storage(hash_groups.filter("is_repeated")),
        ["content_hash"],
        "left",
        ["page_id"],
    )
    records = joined.selectExpr(
        "IF(page_id < response_id, 'revisit', 'response') AS record_type",
        f"{_record_id_sql('page_id')} AS record_id",
        f"'{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}' AS date",
        "coalesce(url, 'about:blank') AS target_uri",
        f"IF(page_id < response_id, {_record_id_sql('response_id')}, NULL) AS refers_to",
        f"IF(page_id < response_id, '{REVISIT_PROFILE}', NULL) AS profile",
        "page_id",
        "'application/http; msgtype=response' AS content_type",
        f"'{HTTP_HEAD}' || length(payload) AS http_head",
        "payload",
    )
    write_warc(records, directory)


def build_archive_index(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per archived page, with the size and digest computed from the stored payload.

    A revisit takes both from its response, whose ``page_id`` is in ``refers_to``. All three are null if the
    response is missing.
    """

    def read_by_type(kind: str, columns: str) -> DataFrame:
        return read_warc(
            spark,
            directory,
            f"record_type string, page_id bigint, {columns}",
            f"record_type = '{kind}'",
        )

    responses = checkpoint_to_storage(
        read_by_type("response", "record_id string, payload binary")
        .selectExpr(
            "* EXCEPT (payload)",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
        .withColumn("payload_digest", _base32_sha1("payload_digest"))
    )
    revisits = read_by_type("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    # Checkpoint the targets so this is a plain join, whose skewed partitions adaptive query execution can split.
    targets = checkpoint_to_storage(
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    index = union_all([responses, revisits.join(targets, "record_id", "left")])
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
