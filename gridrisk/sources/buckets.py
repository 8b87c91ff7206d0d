"""Output tables bucketed by a key, so that windows and joins on that key avoid a shuffle."""

import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from gridrisk.functions.sql import text_literal
from gridrisk.sources import files
from gridrisk.sources.outputs import VERSION_COLUMN, Table


class BucketedTable(Table):
    """A partitioned table whose files are sorted by ``sort_by`` and bucketed by its first column.

    Spark reads bucketing metadata only from its catalog, so reads register the current folders as
    an external table with a name unique to them. The catalog entry holds no data and may be
    dropped between jobs. ``buckets`` must be set before a full write of the table.

    Each partition has one file per bucket. Writes shuffle by both partition and bucket, so the
    bucket count does not limit parallelism. Set ``in_place`` to avoid that shuffle when the input
    already has the same number of buckets.
    """

    in_place = _dealt = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | None,
        layout: Mapping[str, str],
        sort_by: Sequence[str],
    ):
        super().__init__(spark, folder, name, schema, layout, sort_by)
        self.buckets: int = self._state.get("buckets", 1)

    @property
    def bucket(self) -> Column:
        """The expression that computes a row's bucket ID."""
        return pmod(F.hash(self.sort_by[0]), lit(self.buckets))

    def write_dealt(self, rows: DataFrame, **properties) -> Table:
        """Like ``write``, but for rows already shuffled by partition columns and ``bucket``."""
        self._dealt = True
        try:
            return self.write(rows, **properties)
        finally:
            self._dealt = False

    def append(self, rows: DataFrame, **properties) -> Table:
        raise TypeError("a bucketed partition is one folder; use replace_partitions")

    def _commit(self, **changes) -> None:
        super()._commit(**changes, buckets=self.buckets)

    def _save(self, rows: DataFrame, path: str) -> None:
        bucket_key = self.sort_by[0]
        table_name = f"gridrisk_{uuid.uuid4().hex}"
        repartition_args = (
            (self.buckets, bucket_key) if self.in_place else (*self.layout, self.bucket)
        )
        writer = (rows if self._dealt else rows.repartition(*repartition_args)).write
        writer = writer.partitionBy(*self.layout)
        writer.bucketBy(self.buckets, bucket_key).sortBy(*self.sort_by).saveAsTable(
            table_name,
            "parquet",
            path=files.qualify_path(self.spark, path),
            compression="zstd",
        )
        self.spark.sql(f"DROP TABLE {table_name}")

    def _load(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        root = files.qualify_path(self.spark, self.path)
        table_name = (
            f"gridrisk_{hashlib.sha256(f'{root}{folders}'.encode()).hexdigest()[:32]}"
        )
        fields = [field for field in schema if field.name != VERSION_COLUMN]
        columns_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in fields
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet
                PARTITIONED BY ({", ".join(self.layout)})
                CLUSTERED BY ({self.sort_by[0]}) SORTED BY ({", ".join(self.sort_by)})
                INTO {self.buckets} BUCKETS LOCATION {text_literal(root)}"""
        )
        if partitions := [
            _partition_clause(root, leaf_dir) for leaf_dir in self._leaves(folders)
        ]:
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        cols_with_metadata = (
            col(f.name).alias(f.name, metadata=f.metadata) for f in fields
        )
        return self.spark.table(table_name).select(*cols_with_metadata)


def _partition_clause(root: str, leaf_dir: str) -> str:
    partition_values = (segment.split("=") for segment in leaf_dir.split("/")[1:])
    spec = ", ".join(
        f"{name} = {text_literal(value)}" for name, value in partition_values
    )
    return f"PARTITION ({spec}) LOCATION {text_literal(files.join(root, leaf_dir))}"
