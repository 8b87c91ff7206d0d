"""Shared storage for the intermediate results of jobs.

Anything that must survive executor loss is written under ``spark.checkpoint.dir``. Only local
sessions fall back to a temporary directory when it is unset.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridrisk.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="gridrisk-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or files.join(get_shared_folder(spark), f"output-{uuid.uuid4().hex}")


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the copy supports column pruning and has a known size, so downstream joins
    are planned with accurate statistics.
    """
    scratch_df, fs, scratch_path = _write_scratch_copy(rows)
    fs.deleteOnExit(scratch_path)
    return scratch_df


@contextmanager
def briefly_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialized``, but delete the copy on context exit, which suits streaming jobs."""
    scratch_df, fs, scratch_path = _write_scratch_copy(rows)
    try:
        yield scratch_df
    finally:
        fs.delete(scratch_path, True)


def _write_scratch_copy(rows: DataFrame) -> tuple:
    spark = rows.sparkSession
    scratch_dir = files.join(get_shared_folder(spark), f"scratch-{uuid.uuid4().hex}")
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir), *files.resolve_path(
        spark, scratch_dir
    )
