"""Materialize intermediate results in the shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from adtally.session import is_local
from adtally.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlparse(configured_dir).path not in current_dir
    ):
        context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        local_dir = Path(tempfile.gettempdir(), f"adtally-{uuid.uuid4().hex}").as_uri()
        files.make_temporary_folder(spark, local_dir)
        context.setCheckpointDir(local_dir)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to compute it once and truncate its lineage. Use for reused aggregates and in loops."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for fact-sized data whose readers benefit from column pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'staged')}/rows"
    df.write.parquet(path, compression=files.PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)
