"""Versioned output folders with atomic publishing.

A job writes its tables to a new numbered subfolder, a *release*, and then commits it by adding ``release.json``.
Readers use the latest release with this marker. As a result, they never see a partially written warehouse, an
interrupted job leaves the previous output in use, and no job has to delete anything.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.sources import files

MARKER = "release.json"
_FOLDER_NAME = re.compile(r"(\d{6,})_([\w.-]+)")


@dataclass(frozen=True)
class Release:
    """One version of an output folder, with a subfolder per table."""

    spark: SparkSession
    folder: str
    number: int
    name: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.number:06d}_{self.name}"

    @property
    def marker(self) -> str:
        return f"{self.path}/{MARKER}"

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back as a DataFrame."""
        writer = df.write.option("compression", files.PARQUET_CODEC)
        writer.parquet(self.table_path(table), partitionBy=list(partition_by) or None)
        return self.read(table, df.schema)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. A partitioned table needs an explicit ``schema``, since it has no files when empty."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.table_path(table))

    def publish(self, **metadata) -> None:
        """Commit this as the current release, storing ``metadata`` as JSON in the marker file."""
        files.write_text(self.spark, self.marker, json.dumps(metadata, default=str))

    def details(self) -> dict:
        return json.loads(files.read_text(self.spark, self.marker))


def _list_releases(
    spark: SparkSession, folder: str, holding: str = ""
) -> list[Release]:
    names = (
        path.removesuffix(holding).rpartition("/")[2]
        for path in files.glob_paths(spark, f"{folder}/*{holding}")
    )
    matches = filter(None, map(_FOLDER_NAME.fullmatch, names))
    return sorted(
        (Release(spark, folder, int(match[1]), match[2]) for match in matches),
        key=lambda r: r.number,
    )


def list_published_releases(spark: SparkSession, folder: str) -> list[Release]:
    """List a folder's published releases, oldest first."""
    return _list_releases(spark, folder, holding=f"/{MARKER}")


def get_current_release(spark: SparkSession, folder: str) -> Release:
    published = list_published_releases(spark, folder)
    if not published:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return published[-1]


def begin_release(spark: SparkSession, folder: str, name: str | None = None) -> Release:
    """Return the next release, numbered after any unpublished ones. Assumes a single writer per folder."""
    name = name or "unnamed"
    if not _FOLDER_NAME.fullmatch(f"000000_{name}"):
        raise ValueError(
            f"a run or batch name may hold only letters, digits, '_', '.' and '-': {name!r}"
        )
    existing_releases = _list_releases(spark, folder)
    return Release(
        spark,
        folder,
        existing_releases[-1].number + 1 if existing_releases else 1,
        name,
    )


def replace_table(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Replace a table by publishing it in a new release, and return the stored table."""
    release = begin_release(df.sparkSession, folder)
    stored_df = release.write(table, df)
    release.publish()
    return stored_df


def read_table(
    spark: SparkSession, folder: str, table: str, expected_schema: str | None = None
) -> DataFrame:
    """Read a table's latest published version, failing fast if it is missing or doesn't match ``expected_schema``."""
    releases = reversed(list_published_releases(spark, folder))
    latest = next(
        (
            release
            for release in releases
            if files.exists(spark, release.table_path(table))
        ),
        None,
    )
    if latest is None:
        raise FileNotFoundError(f"no table {table} has been published in {folder}")
    df = latest.read(table)
    if expected_schema:
        actual = df.schema.simpleString()
        expected = StructType.fromDDL(expected_schema).simpleString()
        if actual != expected:
            raise ValueError(f"{table} has schema {actual}, expected {expected}")
    return df


def find_completed_release(
    spark: SparkSession, folder: str, run_name: str | None
) -> Release | None:
    """Return the current release if ``run_name`` published it, so that a restarted run can skip the step."""
    published = list_published_releases(spark, folder) if run_name else []
    return published[-1] if published and published[-1].name == run_name else None
