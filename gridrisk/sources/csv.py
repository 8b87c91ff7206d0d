"""Read and write CSV files, and parse and validate raw CSV lines."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    isnotnull,
    length,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from gridrisk.functions.sql import evaluate_once
from gridrisk.sources.files import FILE_ORDER

# Standard quoting, ISO dates and no trimming, so that every value survives a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Required field format for each data type. Spark's casts alone would also accept padding,
# exponents, NaN and partial dates.
_INTEGER_PATTERN = r"-?[0-9]+"
_FIELD_PATTERNS = {
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): r"-?[0-9]+(\.[0-9]+)?",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write one file with a header per partition. Nulls are blank; empty strings are ``""``."""
    rows.write.options(**_CSV_OPTIONS, lineSep="\n").csv(folder)


def _strict_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    # Spark reads "" as null by default. A random nullValue keeps empty strings distinct from nulls.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read files written by ``write_csv``, failing the job on a schema mismatch."""
    return _strict_reader(spark, schema).options(multiLine=True, lineSep="\n").csv(path)


def read_external_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read external CSV files (one record per line, any line ending), split across tasks.

    Adds ``file_order``, a sort key that restores the original row order.
    """
    return (
        _strict_reader(spark, schema)
        .csv(path)
        .selectExpr("*", f"{FILE_ORDER} AS file_order")
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the raw CSV ``line`` column, adding the ``schema`` columns and a ``well_formed`` flag.

    Empty lines and headers are dropped. A line is well formed if it has exactly the declared
    fields and each non-empty field is valid for its type; otherwise all its values are null.
    """
    string_schema = ", ".join(f"{name} STRING" for name in schema.names)
    records_df = lines_df.filter(~col("line").isin("", ",".join(schema.names)))
    # Check the field count first, because a line with thousands of fields would crash the parser.
    delimiter_count = length(regexp_replace("line", '"[^"]*"|[^,"]+', ""))
    fields = when(
        delimiter_count == len(schema) - 1,
        from_csv("line", string_schema, {"escape": '"'}),
    )
    fields_df = records_df.withColumn("_fields", evaluate_once(fields))
    raw_cols = {field.name: col(f"_fields.{field.name}") for field in schema}
    typed_cols = {
        field.name: _parse_field(raw_cols[field.name], field.dataType)
        for field in schema
    }
    well_formed = isnotnull("_fields")
    for name in schema.names:
        well_formed &= raw_cols[name].isNull() | col(name).isNotNull()
    return (
        fields_df.withColumns(typed_cols)
        .withColumn("well_formed", well_formed)
        .withColumns(
            {name: expr(f"IF(well_formed, {name}, NULL)") for name in schema.names}
        )
        .drop("_fields")
    )


def _parse_field(raw_col: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return raw_col
    return when(
        raw_col.rlike(rf"\A{_FIELD_PATTERNS[data_type]}\z"), raw_col.try_cast(data_type)
    )
