"""Intermediate tables that survive executor loss, with eager cleanup of disk space and memory."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridrisk.session import release_driver_memory
from gridrisk.workspace import briefly_materialized, materialized

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write ends, rather than at a later garbage collection.

    Also releases the driver memory used to prepare the write.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
    release_driver_memory(spark)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage for the lifetime of the application."""
    with releasing_shuffles(df.sparkSession):
        return materialized(df)


class ScratchSpace(ExitStack):
    """Context manager for temporary tables in shared storage, which are deleted on exit."""

    def table(self, df: DataFrame) -> DataFrame:
        with releasing_shuffles(df.sparkSession):
            return self.enter_context(briefly_materialized(df))
