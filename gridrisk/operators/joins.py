"""Skew-aware joins and fan-outs that keep partitions balanced when there are hot keys."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gridrisk.functions.sql import array_literal
from gridrisk.session import get_shuffle_partitions
from gridrisk.workspace import checkpoint_df

SALT = "_salt"

# Keys with fewer rows than this are never worth salting.
MIN_HOT_KEY_ROWS = 64

# Sample size for planning partitions: a base size plus an increment per shuffle partition.
GLANCED, GLANCED_PER_PARTITION = 5000, 40

# Target compressed bytes per task, which hold up to about a million rows.
BYTES_PER_SPREAD_TASK = 2**20


def estimate_table_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, which is derived from its file sizes."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_source_bytes(table: DataFrame) -> int:
    """Return the total estimated size of a table's sources, skipping those of unknown size."""
    sources = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    default_size = (
        table.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < default_size)


def get_broadcast_threshold(table: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(table: DataFrame, size: int | None = None, copies: int = 1) -> bool:
    """Return whether ``copies`` times a table's size is within the session's broadcast threshold.

    The row count ``size`` is used when given, because Spark's estimate is based on compressed
    bytes and does not account for exploded rows.
    """
    threshold = get_broadcast_threshold(table)
    if size is not None:
        return copies * size * table._jdf.schema().defaultSize() <= threshold
    return copies * estimate_table_bytes(table) <= threshold


def sample_column_values(rows: DataFrame, column: Column) -> tuple[list, int]:
    """Return a sorted sample of a column's non-null values, and the total row count.

    The sample is only used to balance partitions, so it never affects results. It needs no shuffle.
    """
    row_count = rows.count()
    sample_size = GLANCED + GLANCED_PER_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    sample = rows.select(column).sample(
        min(sample_size / max(row_count, 1), 1.0), seed=0
    )
    return (
        sorted(value for (value,) in sample.collect() if value is not None),
        row_count,
    )


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot join key to the number of salts it needs.

    A key is hot if it has more than half the rows of an average partition, so there are at most
    twice as many hot keys as shuffle partitions, and at most four times as many salts.
    """
    sample, row_count = sample_column_values(rows, xxhash64(*on))
    rows_per_salt = max(
        row_count / (2 * get_shuffle_partitions(rows.sparkSession)), MIN_HOT_KEY_ROWS
    )
    salt_counts = {
        h: math.ceil(n * row_count / len(sample) / rows_per_salt)
        for h, n in Counter(sample).items()
    }
    return {h: n for h, n in salt_counts.items() if n > 1}


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    key: Sequence[str],
    how: str = "left",
    size: int | None = None,
    like: DataFrame | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table`` (left, inner or anti), handling skewed join keys.

    ``table`` is broadcast if it fits; ``size`` is an optional upper bound on its row count.
    Otherwise, rows with a hot join key (including null) are salted by hashing ``key``, and only the
    table rows for those join keys are replicated across the salts. Either way, the returned plan
    reads each side once, so lookups can be chained.

    Detecting hot keys evaluates ``rows``. To avoid recomputing it, pass ``like``, a cheaper
    DataFrame with the same join keys, or set ``costly`` to checkpoint ``rows`` first.
    """
    on = list(on)
    if fits_broadcast(table, size):
        return rows.join(broadcast(table), on, how)
    if how == "anti":
        table = table.select(*on).distinct()
    if size is not None:
        table = table.hint("merge")
    if costly:
        rows = checkpoint_df(rows)
    hot_keys = find_hot_keys(rows if like is None else like, on)
    if not hot_keys:
        return rows.join(table, on, how)
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    salt_counts = map_from_arrays(
        expr(array_literal(hot_keys, "BIGINT")),
        expr(array_literal(hot_keys.values(), "INT")),
    )
    num_salts = when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    rows = rows.withColumn(SALT, pmod(xxhash64(*map(expr, key)), num_salts).cast("int"))
    salted_table = table.withColumn(SALT, explode(sequence(lit(0), num_salts - 1)))
    return rows.join(salted_table, [*on, SALT], how).drop(SALT)


def spread(
    rows: DataFrame, key: str, fanout: int, like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` as needed for a step that multiplies the row count by ``fanout``.

    ``like`` is a table that is at least as large and whose size Spark can estimate better.
    """
    expanded_bytes = fanout * estimate_table_bytes(rows if like is None else like)
    num_partitions = min(
        expanded_bytes // BYTES_PER_SPREAD_TASK,
        get_shuffle_partitions(rows.sparkSession),
    )
    return rows.repartition(num_partitions, key) if num_partitions > 1 else rows


def with_global_aggregates(
    rows: DataFrame, *aggregates: str | Column, of: DataFrame | None = None
) -> DataFrame:
    """Add global aggregates computed over ``of`` (default: ``rows``) to every row."""
    columns = (expr(agg) if isinstance(agg, str) else agg for agg in aggregates)
    summary = (rows if of is None else of).agg(struct(*columns))
    return rows.withColumn("_summary", summary.scalar()).select(
        *rows.columns, "_summary.*"
    )


def with_global_min_max(
    rows: DataFrame, columns: Sequence[str], of: DataFrame | None = None
) -> DataFrame:
    """Add each column's global min and max to every row as ``NAME_low`` and ``NAME_high``."""
    min_exprs = (f"min({name}) AS {name}_low" for name in columns)
    max_exprs = (f"max({name}) AS {name}_high" for name in columns)
    return with_global_aggregates(rows, *min_exprs, *max_exprs, of=of)
