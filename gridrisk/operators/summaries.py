"""Mergeable aggregates per node and month, used to derive normals and yearly ranges.

A correction is applied to a normal by re-aggregating the affected month. Unlike subtracting the old
value from a running sum, this leaves no residual rounding error, even for extreme outliers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, month, trunc, year

from gridrisk.domain import VARIABLES


def month_summaries(readings: DataFrame) -> DataFrame:
    """Count days and aggregate each variable per node and month; ``date`` is the month start."""
    aggs = (
        f"{f}({v}) AS {v}_{f}"
        for v in VARIABLES
        for f in ("count", "sum", "min", "max")
    )
    grouped = readings.groupBy("node_id", trunc("date", "month").alias("date"))
    return grouped.agg(count("*").alias("days"), *map(expr, aggs))


def normals_from_summaries(summaries: DataFrame) -> DataFrame:
    """Compute ``monthly_normals`` from the monthly aggregates."""
    means = (f"try_divide(sum({v}_sum), sum({v}_count)) AS {v}" for v in VARIABLES)
    grouped = summaries.groupBy("node_id", month("date").alias("month"))
    return grouped.agg(F.sum("days").alias("days"), *map(expr, means))


def compute_yearly_ranges(summaries: DataFrame) -> DataFrame:
    """Compute each variable's min (``NAME_low``) and max (``NAME_high``) per node and ``year``."""
    mins = (F.min(f"{name}_min").alias(f"{name}_low") for name in VARIABLES)
    maxes = (F.max(f"{name}_max").alias(f"{name}_high") for name in VARIABLES)
    return summaries.groupBy("node_id", year("date").alias("year")).agg(*mins, *maxes)
