"""Catalog of a territory's source tables, stored as ``NAME.parquet`` under one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType

from gridrisk.schemas import DELIVERY_SCHEMAS, NON_NULLABLE_COLUMNS, SOURCE_SCHEMAS
from gridrisk.sources import files


class SchemaMismatchError(ValueError):
    """A declared column is missing, has the wrong type or violates a not-null constraint."""


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark's aggregates skip nulls but not NaN."""
    return df.selectExpr(
        *(
            (
                f"nanvl(`{field.name}`, NULL) AS `{field.name}`"
                if isinstance(field.dataType, FloatType | DoubleType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


@dataclass(frozen=True)
class Catalog:
    """Provides access to source tables by name. Each may be a single file or a folder of files."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return files.join(self.data_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, replacing NaN with null."""
        return nan_to_null(self.read_verbatim(name))

    def read_verbatim(self, name: str) -> DataFrame:
        """Read a table with its declared schema, leaving all values unchanged."""
        return self.spark.read.schema(
            (SOURCE_SCHEMAS | DELIVERY_SCHEMAS)[name]
        ).parquet(self.path(name))

    def read_undeclared(self, name: str) -> DataFrame:
        """Read a table with its inferred schema for validation, replacing NaN with null."""
        return nan_to_null(self.spark.read.parquet(self.path(name)))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema, replacing NaN with null."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(name)
        if not files.is_folder(self.spark, path):
            # A file stream source needs a folder or a glob, so express a single file as a glob.
            path = files.join(self.data_dir, f"{{{name}}}.parquet")
        return nan_to_null(reader.parquet(path))

    def create(self, name: str, df: DataFrame) -> int:
        """Write a source table that does not exist yet and return its row count.

        Raises ``SchemaMismatchError`` before writing if a non-nullable column contains nulls.
        """
        required_cols = NON_NULLABLE_COLUMNS.get(name, ())
        row_count, *non_null_counts = df.selectExpr(
            "count(*)", *(f"count({c})" for c in required_cols)
        ).first()
        if cols_with_nulls := [
            column for column, n in zip(required_cols, non_null_counts) if n < row_count
        ]:
            raise SchemaMismatchError(
                f"{name}: some rows lack {', '.join(cols_with_nulls)}"
            )
        df.to(SOURCE_SCHEMAS[name]).write.parquet(self.path(name))
        return row_count

    def require_schema(self, name: str) -> None:
        """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type."""
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        expected_types = {
            field.name: field.dataType.simpleString() for field in SOURCE_SCHEMAS[name]
        }
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
            for column, expected_type in expected_types.items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
