"""Parallel reader for an array of objects inside a large JSON document.

Spark's JSON reader processes a multiline document in a single task. Its text reader can split a
file on any delimiter, so this module splits on every opening brace. A fragment alone does not show
whether it is inside a string or how deeply it is nested; both are derived from running totals,
first of quotes and then of braces. The totals use only a few structural tokens per fragment. The
full text is joined back at the end to reassemble each object, which the caller parses with
``from_json``.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from gridrisk.operators.joins import lookup
from gridrisk.operators.ordering import with_running_totals
from gridrisk.workspace import materialized

# Sentinel for the start of the target array. Valid JSON never contains this raw control character.
_LIST_MARKER = "\x02"


class MalformedJsonError(ValueError):
    """A file has unbalanced braces or quotes, or a top-level value that is not an object."""


def _read_fragments(spark: SparkSession, path: str, array_key: str) -> DataFrame:
    """Split files on opening braces; ``marks`` keeps the quotes, colons and closing braces."""
    tokens = regexp_replace("value", r"\\.", "x")
    tokens = regexp_replace(
        tokens, rf'"{re.escape(array_key)}"\s*:\s*\[', f":{_LIST_MARKER}"
    )
    tokens = regexp_replace(
        tokens, rf'[^":}}{_LIST_MARKER}\s][^":}}{_LIST_MARKER}]*', "x"
    )
    return spark.read.text(path, lineSep="{").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("piece"),
        regexp_replace(tokens, r"\s+", "").alias("marks"),
        "value",
    )


def _with_nesting_state(fragments_df: DataFrame) -> DataFrame:
    """Compute each fragment's initial ``quoted`` state and ``depth``, and its tokens at depth 1."""

    def with_file_running_totals(df: DataFrame, value_col: str) -> DataFrame:
        return with_running_totals(df, "piece", [value_col], ["file"], col("split"))

    key_cols = ["file", "split", "piece"]
    quote_counts_df = fragments_df.selectExpr(
        *key_cols, "marks", """regexp_count(marks, '"') AS quotes"""
    )
    depth_deltas_df = with_file_running_totals(quote_counts_df, "quotes").selectExpr(
        *key_cols,
        "quotes_total",
        "(quotes_so_far - quotes) % 2 = 1 AS quoted",
        """split(regexp_replace(IF(quoted, '"', '') || marks, '"[^"]*"?', 'x'), '}') AS levels""",
        # Count an opening brace after each fragment, even a file's last, unless inside a string.
        "int(quotes_so_far % 2 = 0) - (size(levels) - 1) AS rise",
    )
    return with_file_running_totals(depth_deltas_df, "rise").selectExpr(
        *key_cols,
        "struct(split, piece) AS at",
        "quoted",
        "int(rise_so_far - rise) AS depth",
        "nvl(get(levels, depth - 1), '') AS top",
        """quotes_total % 2 = 1 OR rise_total != 1
           OR size(levels) > depth + 1 OR nvl(get(levels, depth), '') != '' AS broken""",
    )


def _filter_object_fragments(nesting_df: DataFrame) -> DataFrame:
    """Keep the fragments of the target objects; ``starts`` is 1 on each object's first fragment."""
    file_stats_df = nesting_df.groupBy("file").agg(
        expr(f"bool_or(contains(top, '{_LIST_MARKER}')) AS listed"),
        expr(f"min(IF(top RLIKE '{_LIST_MARKER}[^:]*$', at, NULL)) AS opened"),
        expr("count_if(depth = 1 AND NOT quoted) AS outermost"),
        expr("bool_or(broken) AS damaged"),
    )
    file_stats_df = materialized(file_stats_df)
    if malformed := file_stats_df.filter("damaged OR listed AND outermost > 1").first():
        raise MalformedJsonError(
            f"{malformed.file} is neither one JSON object nor a series of them"
        )
    num_files = file_stats_df.count()
    fragments_df = lookup(
        nesting_df, file_stats_df, ["file"], ["piece"], size=num_files
    )
    trailing_keys_df = fragments_df.filter("at > opened AND contains(top, ':')")
    array_ends_df = trailing_keys_df.groupBy("file").agg(F.min("at").alias("closed"))
    return (
        lookup(
            fragments_df,
            array_ends_df,
            ["file"],
            ["piece"],
            size=num_files,
            like=nesting_df,
        )
        .filter(
            "IF(listed, depth > 1 AND at > opened AND at <= nvl(closed, at), depth > 0)"
        )
        .withColumn("starts", expr("int(NOT quoted AND depth = IF(listed, 2, 1))"))
        .select("file", "split", "piece", "starts")
    )


def read_objects(spark: SparkSession, path: str, array_key: str) -> DataFrame:
    """Read each object at ``path`` as its zero-based ``position`` in file order and its ``json``.

    Objects come from the ``array_key`` array of a file's single top-level object. If there is no
    such array, the top-level objects themselves are returned, as in JSON Lines. ``json`` may have
    trailing text after the end of the object, which ``from_json`` ignores.
    """
    fragments_df = materialized(_read_fragments(spark, path, array_key))
    object_fragments_df = _filter_object_fragments(
        materialized(_with_nesting_state(fragments_df))
    )
    numbered_df = with_running_totals(
        object_fragments_df, "piece", ["starts"], bucket=struct("file", "split")
    )
    sorted_values_sql = "sort_array(collect_list(struct(split, piece, value))).value"
    return (
        fragments_df.join(
            numbered_df.selectExpr("piece", "starts_so_far - 1 AS position"), "piece"
        )
        .groupBy("position")
        .agg(expr(f"'{{' || array_join({sorted_values_sql}, '{{') AS json"))
    )
