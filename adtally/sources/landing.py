"""Ingest CSV uploads through the landing folder, laid out as ``<feed>/<file id>_<any name>.csv``."""

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from adtally.operators.frames import create_literal_table
from adtally.session import run_concurrently
from adtally.sources import files
from adtally.sources.csv_parts import split_into_parts
from adtally.sources.csv_records import raw_rows, get_rejects, split_records
from adtally.sources.feeds import FEEDS, Feed
from adtally.sources.releases import Release
from adtally.sources.scratch import stage

WHOLE_FILE_BYTES = 32 * 1024 * 1024


def land_uploads(
    uploads: DataFrame, landing_dir: str, feeds: tuple[Feed, ...] = FEEDS
) -> int:
    """Write uploads to the landing folder in parallel, skipping existing files, and return the number written."""
    folder_uri = files.qualify_path(uploads.sparkSession, landing_dir).replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(folder_uri)
        num_written = 0
        for upload in (upload for batch in batches for upload in batch.to_pylist()):
            folder = f"{root}/{upload['feed']}"
            path = f"{folder}/{upload['name']}"
            if not file_system.get_file_info(path).is_file:
                file_system.create_dir(folder)
                # Spark ignores names that start with "_", so readers never see a partial file from a failed attempt.
                temp_path = f"{folder}/_{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(upload["content"])
                file_system.move(temp_path, path)
                num_written += 1
        yield pa.record_batch({"files": [num_written]})

    safe_name_expr = r"left(regexp_replace(regexp_replace(file_name, r'\.csv\z', ''), r'[^\w.-]', '_'), 100)"
    # Spark skips zero-byte files, so write an empty upload as a blank line to let it be reported.
    content_expr = r"binary(coalesce(nullif(csv_text, ''), '\n'))"
    files_df = uploads.filter(
        f"feed IN ({', '.join(repr(feed.name) for feed in feeds)})"
    ).selectExpr(
        "feed",
        f"concat(file_id, '_', {safe_name_expr}, '.csv') AS name",
        f"{content_expr} AS content",
    )
    return (
        files_df.mapInArrow(write_files, "files bigint")
        .selectExpr("coalesce(sum(files), 0)")
        .first()[0]
    )


def _parse_records(text_df: DataFrame, feed: Feed) -> DataFrame:
    id_prefix_expr = (
        r"try_cast(regexp_substr(file_path, r'(?<=/)-?\d+(?=_[^/]*\z)') AS bigint)"
    )
    id_expr = f"coalesce({id_prefix_expr}, xxhash64(file_path))"
    return split_records(
        text_df.selectExpr(
            f"{id_expr} AS file_id", "file_path", f"'{feed.name}' AS feed", "csv_text"
        )
    )


def _read_texts(spark: SparkSession, folder: str, whole_file_bytes: int) -> DataFrame:
    """Read small files whole and large files in parts, returning ``file_path`` and ``csv_text``."""
    if not files.exists(spark, folder):
        return create_literal_table(spark, [], "file_path string, csv_text string")

    def scan(**options) -> DataFrame:
        return spark.read.schema("value string").text(
            folder, recursiveFileLookup=True, **options
        )

    is_small = f"_metadata.file_size <= {whole_file_bytes}"
    small_files = (
        scan(wholetext=True)
        .filter(is_small)
        .selectExpr("_metadata.file_path", "value AS csv_text")
    )
    large_file_lines = scan(lineSep="\n").filter(f"NOT {is_small}")
    return (
        small_files
        if large_file_lines.isEmpty()
        else small_files.unionByName(split_into_parts(large_file_lines))
    )


def load_feed(
    landing_dir: str,
    feed: Feed,
    release: Release,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Load a feed's landed files into its raw table and return that table.

    Invalid files and records with too many cells go to ``<feed>_rejects``. A file with no ID prefix in its name
    uses the hash of its path as ``file_id``. Files larger than ``whole_file_bytes`` are split across tasks.
    """
    records = stage(
        _parse_records(
            _read_texts(release.spark, f"{landing_dir}/{feed.name}", whole_file_bytes),
            feed,
        )
    )
    tables = {
        feed.table: raw_rows(records, feed),
        f"{feed.name}_rejects": get_rejects(records),
    }
    return run_concurrently(
        release.spark, [partial(release.write, name, df) for name, df in tables.items()]
    )[0]
