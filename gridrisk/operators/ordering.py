"""Running totals, row indices and exact medians without moving a whole group to one partition.

Rows are range-bucketed by sort key and sorted within each bucket. Only the bucket totals are
sorted across the whole group.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit

from gridrisk.functions.numeric import bucketize
from gridrisk.functions.sql import array_literal
from gridrisk.operators.joins import sample_column_values
from gridrisk.session import get_shuffle_partitions
from gridrisk.workspace import checkpoint_df

BUCKETS_PER_PARTITION = 4

_CONTAINS_MEDIAN = "2 * _n_before <= n_total AND 2 * (_n_before + _n_inside) >= n_total"


def quantile_bucket(df: DataFrame, value_expr: str) -> Column:
    """Return an order-preserving quantile bucket for a numeric expression; evaluates ``df``.

    Rows with distinct values fill the buckets evenly, however tightly the values are clustered.
    """
    sample, _ = sample_column_values(df, expr(f"double({value_expr})"))
    step = max(
        len(sample)
        // (BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
        1,
    )
    return bucketize(f"double({value_expr})", sorted(set(sample[step::step])))


def cumulative_window(by: Sequence[str], order_by: str | list[str]) -> WindowSpec:
    """Return a window from the first row of each group through the current row."""
    window = Window.partitionBy(*by).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _compute_bucket_offsets(
    df: DataFrame,
    sum_cols: Sequence[str],
    by: Sequence[str],
    ranged: Sequence[str] = (),
) -> DataFrame:
    """Sum each of ``sum_cols`` per bucket, over the preceding buckets and over the whole group."""
    window_spec = f"{'PARTITION BY ' if by else ''}{', '.join(by)} ORDER BY _bucket"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_group = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    buckets = df.groupBy(*by, "_bucket").agg(
        *(expr(f"sum({c}) AS _{c}_inside") for c in sum_cols),
        *(expr(f"min({name}) AS _{name}_low") for name in ranged),
        *(expr(f"max({name}) AS _{name}_high") for name in ranged),
    )
    return buckets.selectExpr(
        "*",
        *(
            f"coalesce(sum(_{c}_inside) {over_preceding}, 0) AS _{c}_before"
            for c in sum_cols
        ),
        *(f"sum(_{c}_inside) {over_group} AS {c}_total" for c in sum_cols),
        *(f"min(_{name}_low) {over_group} AS {name}_low" for name in ranged),
        *(f"max(_{name}_high) {over_group} AS {name}_high" for name in ranged),
    )


def with_running_totals(
    df: DataFrame,
    order_by: str | list[str],
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    bucket: Column | None = None,
    ranged: Sequence[str] = (),
) -> DataFrame:
    """Add ``NAME_so_far`` (inclusive) and ``NAME_total`` for each of ``sum_cols``, per group.

    ``order_by`` must be unique within a group, so aggregate ties first; it and ``by`` must not
    contain nulls. Rows sort by ``bucket`` first, which defaults to quantile buckets of a numeric
    ``order_by``. Columns in ``ranged`` get their group's min and max, ``NAME_low`` and ``NAME_high``.
    """
    bucketed = df.withColumn(
        "_bucket", quantile_bucket(df, order_by) if bucket is None else bucket
    )
    bucket_window = cumulative_window([*by, "_bucket"], order_by)
    # Spark cannot tell that buckets are far fewer than rows, and might broadcast the rows instead.
    offsets = _compute_bucket_offsets(bucketed, sum_cols, by, ranged).hint(
        "shuffle_hash"
    )
    return bucketed.join(offsets, [*by, "_bucket"]).select(
        *df.columns,
        *(
            (F.sum(c).over(bucket_window) + col(f"_{c}_before")).alias(f"{c}_so_far")
            for c in sum_cols
        ),
        *(f"{c}_total" for c in sum_cols),
        *(f"{name}_{suffix}" for name in ranged for suffix in ("low", "high")),
    )


def compute_grouped_medians(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` per group from one ``(*by, value, n)`` row per distinct value.

    Bucket totals identify the buckets that contain a group's median, and only those are sorted.
    Groups with only null values are omitted.
    """
    non_null = counts.filter("value IS NOT NULL")
    bucketed = non_null.withColumn("_bucket", quantile_bucket(counts, "value"))
    median_buckets = (
        _compute_bucket_offsets(bucketed, ["n"], by)
        .filter(_CONTAINS_MEDIAN)
        .hint("shuffle_hash")
    )
    return _median_from_counts(bucketed.join(median_buckets, [*by, "_bucket"]), by)


def _median_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    cumulative_count = F.sum("n").over(
        cumulative_window([*by, "_bucket"], "value")
    ) + col("_n_before")
    return (
        counts.withColumn("so_far", cumulative_count)
        .filter("2 * (so_far - n) <= n_total AND 2 * so_far >= n_total")
        .groupBy(*by)
        .agg(avg("value").alias("median"))
    )


def compute_column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` of each non-empty numeric column, with its name in ``item``.

    Only the values in the one or two buckets that contain a column's median are shuffled.
    """
    numeric_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    values = (
        numeric_df.unpivot([], list(columns), "item", "value")
        .dropna()
        .withColumn("n", lit(1))
    )
    bucketed = values.withColumn("_bucket", quantile_bucket(values, "value"))
    median_buckets = broadcast(
        _compute_bucket_offsets(bucketed, ["n"], ["item"]).filter(_CONTAINS_MEDIAN)
    )
    grouped = bucketed.join(median_buckets, ["item", "_bucket"]).groupBy(
        *median_buckets.columns, "value"
    )
    return _median_from_counts(
        grouped.agg(F.sum("n").alias("n")).repartition("item"), ["item"]
    )


def with_row_index(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort by a unique key and add a zero-based ``position``; partitions stay in sort order.

    Range partitioning balances any key distribution. The sorted result is checkpointed so that
    counting and numbering see the same partitions, even after an executor is lost.
    """
    sorted_df = checkpoint_df(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(count("*"), F.min("_serial")).collect()
    )
    sizes = {part: size for part, size, _ in partition_stats}
    min_ids = {part: min_id for part, _, min_id in partition_stats}
    starts = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    offsets = [start - min_ids.get(part, 0) for part, start in enumerate(starts)]
    position = expr(f"_serial + {array_literal(offsets, 'BIGINT')}[_part]")
    return sorted_df.select(*df.columns, position.alias("position"))
