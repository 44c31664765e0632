"""What corpus jobs need of a session: this package on the executors, small Arrow batches, and settled steps."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from adtally.session import changed_settings
from adtally.sources import files
from adtally.sources.scratch import create_scratch_folder, stage

type Batches = Iterator[pa.RecordBatch]

PACKAGE_DIR = Path(__file__).parents[1]
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Working arrays take some thirty times the bytes of their text.
SLICE_BYTES = 2 * 1024 * 1024
ROWS_PER_BATCH = 128


@cache
def _ship_package(context: SparkContext) -> None:
    if not PACKAGE_DIR.is_dir():
        return  # It was imported from an archive, which spark-submit has shipped.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zipped:
        for module in PACKAGE_DIR.rglob("*.py"):
            zipped.writestr(
                module.relative_to(PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = create_scratch_folder(spark, "package")
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    context.addPyFile(path)


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and keep Arrow batches small unless the session sets their size."""
    _ship_package(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, 4 * SLICE_BYTES)


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and free their shuffle files. A lost executor then repeats none of it."""
    with changed_settings(rows.sparkSession, {CLEANUP_SETTING: True}):
        return stage(rows)


def read_tokenizer_file(name: str) -> bytes:
    """The content of a tokenizer file. A relative name is looked up in the folder ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Runs of texts, or of lists, of about ``SLICE_BYTES`` bytes or items. No value is split."""
    measure = (
        pc.list_value_length if isinstance(values, pa.ListArray) else pc.binary_length
    )
    sizes = measure(values).fill_null(0).to_numpy()
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    return map(slice, [0, *cuts.tolist()], [*cuts.tolist(), len(values)])


def _release_memory() -> None:
    """Workers live on from job to job, and their allocators would keep the largest working set of each."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_arrow_udf(
    compute: Callable[..., pa.Array], returns: str, *columns: Column | str
) -> Column:
    """A column that ``compute`` makes from Arrow arrays, in slices whose first array has a bounded size."""
    prepare_session(SparkSession.active())

    def in_slices(*arrays: pa.Array) -> pa.Array:
        _release_memory()
        return pa.concat_arrays(
            [
                compute(*(array[part] for array in arrays))
                for part in iter_slices(arrays[0])
            ]
        )

    in_slices.__name__ = getattr(compute, "func", compute).__name__
    # Declared nondeterministic, or Spark would run it a second time for a filter on its result.
    return arrow_udf(in_slices, returns).asNondeterministic()(*columns)


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` for the functions of this package."""
    prepare_session(rows.sparkSession)

    def released(batches: Batches) -> Batches:
        for batch in batches:
            yield batch
            _release_memory()

    def run(batches: Batches) -> Batches:
        yield from compute(released(batches))
        _release_memory()

    return rows.mapInArrow(run, schema)


def map_texts(
    rows: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """The rows that ``compute`` makes of batches of ``rows``, each with a bounded amount of ``text``."""

    def in_slices(batches: Batches) -> Batches:
        return (
            compute(batch[part])
            for batch in batches
            for part in iter_slices(batch["text"])
        )

    return map_batches(rows, in_slices, schema)


def map_rows(
    rows: DataFrame, compute: Callable[[Batches], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """The rows that ``compute`` yields one by one as it streams through the batches of a partition."""

    def in_batches(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist(list(made), schema)
            for made in batched(compute(batches), ROWS_PER_BATCH)
        )

    return map_batches(rows, in_batches, from_arrow_schema(schema))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def expand_struct(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns with their names."""
    name = unique_column_name(rows, "_record")
    widened = rows.withColumn(name, record)
    return widened.withColumns(
        {field: col(name)[field] for field in widened.schema[name].dataType.names}
    ).drop(name)
