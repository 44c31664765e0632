"""The ``warc`` Spark data source, for any file system supported by pyarrow.

``payload`` and ``http_head`` are the two parts of a record's content block, and ``headers`` is a map of all its
headers. Every other column, including in a custom schema, maps to one header: ``record_type`` is WARC-Type,
``content_length`` is Content-Length, ``target_uri`` is WARC-Target-URI, and so on. Filters on header columns are
evaluated before the block is read, and a schema without ``payload`` and ``http_head`` skips the block entirely.
"""

import base64
import hashlib
import io
import json
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from adtally.llm.runtime import SLICE_BYTES, prepare_session
from adtally.llm.warc_records import (
    BLANK_LINE,
    Record,
    encode_record,
    align_to_member_boundaries,
    read_records,
)
from adtally.sources.files import qualify_path

RECORDS_SCHEMA = """record_type string, record_id string, target_uri string, date string, refers_to string,
    payload_digest string, content_type string, content_length bigint, headers map<string, string>,
    http_head string, payload binary"""
BLOCK_COLUMNS = ("http_head", "payload")
NON_HEADER_COLUMNS = (*BLOCK_COLUMNS, "headers")
OWN_PREFIX = "adtally-"
MANIFEST_PREFIX = "_manifest-"
MEGABYTE = 1024 * 1024

COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, values: value in values
    or (None if None in values else False),
}


def _to_arrow_uri(path: str) -> str:
    return path.replace("s3a://", "s3://", 1)


def to_header_name(column: str) -> str:
    words = [
        word.upper() if word in ("id", "uri", "ip") else word.title()
        for word in column.split("_")
    ]
    return (
        "WARC-Type"
        if column == "record_type"
        else "-".join(words if words[0] == "Content" else ["WARC", *words])
    )


def _evaluate_filter(condition: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL's three-valued logic."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(condition, source.IsNull)
    if isinstance(condition, source.EqualNullSafe):
        return value == condition.value
    return (
        None if value is None else COMPARISONS[type(condition)](value, condition.value)
    )


class FileRange(NamedTuple):
    """A byte range of an archive. ``is_exact`` is true if both offsets are known record boundaries."""

    path: str
    start: int
    end: int
    is_exact: bool


class WarcReader(source.DataSourceReader):
    """Read WARC files. Options: ``path`` (a file or directory) and ``partitionBytes`` (compressed partition size)."""

    def __init__(self, options: dict, schema: StructType):
        self.uri = _to_arrow_uri(options["path"])
        self.partition_bytes = int(options.get("partitionBytes", 16 * MEGABYTE))
        self.schema = to_arrow_schema(schema)
        self.header_columns = {
            field.name: (
                to_header_name(field.name).lower(),
                int if isinstance(field.dataType, IntegralType) else str,
            )
            for field in schema
            if field.name not in NON_HEADER_COLUMNS
        }
        self.conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        for condition in filters:
            if (
                getattr(condition, "child", condition).attribute[0]
                in self.header_columns
            ):
                self.conditions.append(condition)
            else:
                yield condition

    def _ranges(self) -> Iterator[FileRange]:
        """Yield the byte ranges to read.

        Files from ``WarcWriter`` become visible once a manifest lists them, and are split at its offsets. Other
        gzipped files are split at arbitrary offsets, which each task aligns to gzip member boundaries.
        Uncompressed files are not split.
        """
        file_system, path = fs.FileSystem.from_uri(self.uri)
        root = file_system.get_file_info(path)
        files = (
            [root]
            if root.is_file
            else file_system.get_file_info(fs.FileSelector(path, recursive=True))
        )
        for file in sorted(files, key=lambda file: file.path):
            name = file.base_name
            if name.startswith(MANIFEST_PREFIX) and name.endswith(".json"):
                with file_system.open_input_file(file.path) as manifest:
                    for archive, offsets in json.load(manifest).items():
                        archive_path = file.path.removesuffix(name) + archive
                        yield from (
                            FileRange(archive_path, *span, is_exact=True)
                            for span in pairwise(offsets)
                        )
            elif (
                file is root
                or name.endswith((".warc", ".warc.gz"))
                and not name.startswith((OWN_PREFIX, "_", "."))
            ):
                starts = (
                    range(0, file.size, self.partition_bytes)
                    if name.endswith(".gz")
                    else [0]
                )
                yield from (
                    FileRange(file.path, *span, is_exact=False)
                    for span in pairwise([*starts, file.size])
                )

    def partitions(self) -> list[source.InputPartition]:
        partition_ranges, size = [[]], 0
        for file_range in self._ranges():
            if size and size + file_range.end - file_range.start > self.partition_bytes:
                partition_ranges.append([])
                size = 0
            partition_ranges[-1].append(file_range)
            size += file_range.end - file_range.start
        return list(map(source.InputPartition, partition_ranges))

    def _wanted_row(self, record: Record) -> dict | None:
        row = {"headers": record.headers}
        for column, (header, cast) in self.header_columns.items():
            row[column] = (
                cast(record.headers[header]) if header in record.headers else None
            )
        if not all(_evaluate_filter(condition, row) for condition in self.conditions):
            return None
        if not set(BLOCK_COLUMNS).isdisjoint(self.schema.names):
            row.update(zip(BLOCK_COLUMNS, record.read_block()))
        return row

    def _rows(self, path: str, start: int, end: int, is_exact: bool) -> Iterator[dict]:
        file_system, _ = fs.FileSystem.from_uri(self.uri)
        with io.BufferedReader(file_system.open_input_file(path), MEGABYTE) as file:
            try:
                span = (
                    (start, end)
                    if is_exact
                    else align_to_member_boundaries(file, start, end)
                )
                yield from filter(
                    None, map(self._wanted_row, read_records(file, *span))
                )
            except (ValueError, zlib.error) as error:
                raise ValueError(f"cannot read {path}: {error}") from error

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(*file_range) for file_range in partition.value
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + sum(
                map(len, row["headers"].values())
            )
            if batch_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self.schema)


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    offsets: dict[str, list[int]]


class WarcWriter(source.DataSourceArrowWriter):
    """Write records to gzipped WARC files and commit them with a manifest.

    Options: ``path``, ``fileBytes``, ``splitBytes`` (the spacing of manifest offsets) and the gzip ``level``.

    Each payload gets a digest, and is stored unless the record is a revisit. Every task attempt writes its own
    files and the manifest lists only committed attempts, so retries after an executor loss create no duplicates.
    """

    def __init__(self, options: dict):
        self.uri = _to_arrow_uri(options["path"])
        self.file_bytes = int(options.get("fileBytes", 1024 * MEGABYTE))
        self.split_bytes = int(options.get("splitBytes", 4 * MEGABYTE))
        self.level = int(options.get("level", 1))

    def _members(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        names = {
            column: to_header_name(column)
            for column in batch.schema.names
            if column not in NON_HEADER_COLUMNS
        }
        for row in batch.to_pylist():
            headers = {
                name: row[column]
                for column, name in names.items()
                if row[column] is not None
            }
            block = (
                row["http_head"].encode() + BLANK_LINE if row.get("http_head") else b""
            )
            if (payload := row.get("payload")) is not None:
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                headers.setdefault("WARC-Payload-Digest", f"sha1:{digest}")
                block += payload if row["record_type"] != "revisit" else b""
            reserved = {"content-length", *map(str.lower, headers)}
            headers.update(
                (name, value)
                for name, value in row.get("headers") or ()
                if name.lower() not in reserved
            )
            yield encode_record(headers, block, self.level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, directory = fs.FileSystem.from_uri(self.uri)
        file_system.create_dir(directory)
        offsets_by_file = {}
        members = chain.from_iterable(map(self._members, iterator))
        for first_member in members:
            name = f"{OWN_PREFIX}{uuid.uuid4().hex}.warc.gz"
            offsets, size = [0], 0
            with file_system.open_output_stream(
                f"{directory}/{name}", compression=None, buffer_size=MEGABYTE
            ) as file:
                for member in chain([first_member], members):
                    if size - offsets[-1] >= self.split_bytes:
                        offsets.append(size)
                    size += file.write(member)
                    if size >= self.file_bytes:
                        break
            offsets_by_file[name] = [*offsets, size]
        return WarcCommitMessage(offsets_by_file)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, directory = fs.FileSystem.from_uri(self.uri)
        file_system.create_dir(directory)
        temp_path = f"{directory}/{MANIFEST_PREFIX}{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as manifest:
            manifest.write(
                json.dumps(
                    dict(
                        item for message in messages for item in message.offsets.items()
                    )
                ).encode()
            )
        file_system.move(temp_path, f"{temp_path}.json")


class WarcDataSource(source.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORDS_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only appended to; write to a new folder instead"
            )
        return WarcWriter(self.options)


@cache
def _register_data_source(spark: SparkSession) -> None:
    prepare_session(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORDS_SCHEMA,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read a WARC file or directory. Missing headers are null; a corrupt file raises an error that names it.

    Only ``where`` is pushed down. Spark 4.1 shares one reader across all scans of a loaded source, so filters pushed
    by one scan would also drop rows from another. The final nondeterministic filter blocks any further pushdown.
    """
    _register_data_source(spark)
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(qualify_path(spark, path))
    )
    return records.where(where).where("spark_partition_id() >= 0")


def write_warc(records: DataFrame, directory: str, **options) -> None:
    """Atomically append records to a directory of WARC archives."""
    _register_data_source(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(
        qualify_path(records.sparkSession, directory)
    )
