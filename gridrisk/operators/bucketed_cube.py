"""A cube partitioned by month and bucketed by node, queried without shuffling its readings."""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    map_from_entries,
    struct,
    try_element_at,
)

from gridrisk.functions.dates import build_date_range_filter
from gridrisk.functions.sql import matches_any_key
from gridrisk.operators.cube import Calendar, Cube, monthly_normals

MONTH_KEY = ["year", "month"]


class BucketedCube(Cube):
    """Current readings partitioned by ``year`` and ``month``, in ``buckets`` buckets by node.

    Windows and aggregations by node need no shuffle. Spark would shuffle the cube for a join key
    wider than the node, so other tables are aggregated to one row per node and co-partitioned.
    """

    def __init__(
        self,
        stored_df: DataFrame,
        buckets: int,
        normals: DataFrame | None,
        calendar: Calendar,
    ):
        super().__init__(
            stored_df.drop(*MONTH_KEY), normals, calendar, deduplicated=True
        )
        self._stored, self.buckets = stored_df, buckets

    def having_any(self, variables: Sequence[str]) -> "BucketedCube":
        filtered_df = self._stored.dropna(how="all", subset=list(variables))
        return BucketedCube(filtered_df, self.buckets, self._normals, self.calendar)

    def _readings_on(self, days: Iterable[dt.date]) -> DataFrame:
        """Return current readings covering at least ``days``, scanning only their partitions."""
        days = set(days)
        partition_filter = matches_any_key(
            MONTH_KEY, {(day.year, day.month) for day in days}
        )
        return self._stored.filter(
            partition_filter & build_date_range_filter("date", days)
        ).drop(*MONTH_KEY)

    def at(self, keys_df: DataFrame) -> Cube:
        """Filter to any number of ``(node_id, day)`` keys, keeping the full cube's normals.

        Dynamic partition pruning scans only the requested months, and their other readings are
        filtered out within each bucket. The calendar bounds the number of months and days per node.
        """
        if not self.calendar.days:
            return self
        # Dynamic partition pruning applies only if the other join side has a filter like this one.
        keys_df = keys_df.filter(
            col("day").between(self.calendar.days[0], self.calendar.days[-1])
        )
        months_df = keys_df.selectExpr(
            "year(day) AS year", "month(day) AS month"
        ).distinct()
        node_days_df = self._per_node(keys_df, collect_set("day").alias("days")).toDF(
            "node", "days"
        )
        join_condition = expr("node_id = node AND array_contains(days, date)")
        pruned_df = self._stored.join(broadcast(months_df), MONTH_KEY, "semi").drop(
            *MONTH_KEY
        )
        normals = (
            monthly_normals(self.current) if self._normals is None else self._normals
        )
        matched_df = pruned_df.join(
            node_days_df.hint("shuffle_hash"), join_condition, "semi"
        )
        return Cube(matched_df, normals, self.calendar, deduplicated=True)

    def beside(
        self, df: DataFrame, lookup_df: DataFrame, period_col: str, row_period: Column
    ) -> DataFrame:
        """Left-join cube rows with ``lookup_df`` on node and period, without shuffling the cube.

        ``row_period`` gives the period of a row in ``df``, such as its date or month.
        ``lookup_df`` must be unique on ``node_id`` and ``period_col``.
        """
        values = struct(*lookup_df.drop("node_id", period_col).columns)
        period_map = map_from_entries(collect_list(struct(period_col, values))).alias(
            "found"
        )
        joined_df = df.join(
            self._per_node(lookup_df, period_map).hint("shuffle_hash"),
            "node_id",
            "left",
        )
        matched_df = joined_df.withColumn("found", try_element_at("found", row_period))
        return matched_df.select(*df.columns, "found.*")

    def _per_node(self, df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.repartition(self.buckets, "node_id").groupBy("node_id").agg(agg_expr)
