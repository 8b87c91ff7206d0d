"""The daily weather cube: current readings, stored days, normals and per-node time series.

Raw data may contain any number of rows per node and day. The first step deduplicates them to the
current (latest) reading, so every later step sees at most one row per node and calendar day.
"""

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from gridrisk.domain import TRAILING_DAYS, VARIABLES
from gridrisk.functions.dates import (
    EPOCH,
    ONE_DAY,
    get_contiguous_date_ranges,
    build_date_range_filter,
)
from gridrisk.functions.numeric import bucketize, scaled
from gridrisk.functions.sql import array_literal
from gridrisk.operators.joins import estimate_source_bytes, spread
from gridrisk.operators.sieve import sifted
from gridrisk.session import get_shuffle_partitions, create_local_df

# A sequential year-month index. A node's readings for one period share a partition.
PERIOD = "_period"
NODE_PERIOD_KEY = ["node_id", PERIOD]

# This many compressed bytes hold a few million readings, which a task can sort in memory.
BYTES_PER_SORT_TASK = 2**25


def period_sql(date_col: str) -> str:
    """Return SQL for a date's period. It is never null, so joins add no filter to a shared scan."""
    return f"coalesce(year({date_col}) * 12 + month({date_col}), 0)"


def repartition_by_period(
    readings: DataFrame, node_key: Column | str = "node_id"
) -> DataFrame:
    """Add ``PERIOD`` and repartition by node and period, with enough partitions to sort in memory.

    ``node_key`` may identify groups of nodes that must share a partition.
    """
    period = expr(period_sql("date"))
    num_tasks = estimate_source_bytes(readings) // BYTES_PER_SORT_TASK
    partition_args = (
        [num_tasks] if num_tasks > get_shuffle_partitions(readings.sparkSession) else []
    )
    return readings.repartition(*partition_args, node_key, period).withColumn(
        PERIOD, period
    )


def expand_months_to_periods(monthly_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Repeat each calendar ``month`` row for every matching ``PERIOD`` that has readings."""
    periods_df = readings.selectExpr(
        "month(date) AS month", f"{period_sql('date')} AS {PERIOD}"
    )
    return monthly_df.join(broadcast(periods_df.distinct()), "month")


def current_readings_by_period(
    readings: DataFrame,
    value_cols: Sequence[str] = VARIABLES,
    group: Column | None = None,
) -> DataFrame:
    """Return the ``current_readings`` of a whole cube, partitioned by ``repartition_by_period``.

    Most of its readings are current, so map-side aggregation would only use up memory and widen
    the rows. They are shuffled unaggregated, and sorted once for this step and for all later joins
    on ``NODE_PERIOD_KEY``. A date filter is pushed down to the scan only if it is applied first.
    If ``group`` maps each node to a group, readings are partitioned by group and period instead.
    """
    valid_df = readings.filter("node_id IS NOT NULL AND date IS NOT NULL")
    projected_df = valid_df.select("node_id", "date", "reading_id", *value_cols)
    if group is None:
        partitioned_df = repartition_by_period(projected_df)
        window_key = NODE_PERIOD_KEY
    else:
        partitioned_df = repartition_by_period(projected_df, group).withColumn(
            "_group", group
        )
        window_key = [*NODE_PERIOD_KEY, "_group"]
    dedup_window = Window.partitionBy(*window_key).orderBy("date", desc("reading_id"))
    is_outdated = F.lag("date").over(dedup_window).eqNullSafe(col("date"))
    return (
        partitioned_df.withColumn("outdated", is_outdated)
        .filter("NOT outdated")
        .drop("outdated", "_group")
    )


def current_readings(
    readings: DataFrame,
    value_cols: Sequence[str] = VARIABLES,
    extras: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``reading_id`` per node and date, null values included.

    Duplicates are aggregated before the shuffle, which suits a subset of the cube. ``extras`` are
    additional SQL aggregates over all rows of the node and date.
    """
    # One max_by per column keeps this a hash aggregate; tied ids are duplicates, so columns agree.
    latest_exprs = (f"max_by({name}, reading_id) AS {name}" for name in value_cols)
    aggregates = ("max(reading_id) AS reading_id", *latest_exprs, *extras)
    # Applying the null filters that joins would infer lets all consumers share a scan and shuffle.
    valid_df = readings.filter("node_id IS NOT NULL AND date IS NOT NULL")
    return valid_df.groupBy("node_id", "date").agg(*map(expr, aggregates))


def monthly_normals(current_df: DataFrame) -> DataFrame:
    """Return the number of ``days`` and each variable's mean per node and calendar ``month``."""
    means = (expr(f"avg({name}) AS {name}") for name in VARIABLES)
    # A non-nullable month keeps joins from adding a filter to this branch of a shared scan.
    month = expr("coalesce(month(date), 0) AS month")
    return current_df.groupBy("node_id", month).agg(expr("count(*) AS days"), *means)


def validate_window(window: int) -> int:
    if window < 1:
        raise ValueError(f"a window must span at least one day, not {window}")
    return window


def with_trailing_means(
    current_df: DataFrame, window: int = TRAILING_DAYS
) -> DataFrame:
    """Add each variable's mean over the last ``window`` calendar days, and a ``days`` row count."""
    validate_window(window)
    over_clause = (
        "OVER (PARTITION BY node_id ORDER BY day_number"
        f" RANGE BETWEEN {window - 1} PRECEDING AND CURRENT ROW)"
    )
    return current_df.selectExpr("*", "unix_date(date) AS day_number").selectExpr(
        *current_df.columns,
        f"int(count(*) {over_clause}) AS days",
        *(f"avg({name}) {over_clause} AS {name}_{window}d" for name in VARIABLES),
    )


def compute_anomalies(current_df: DataFrame) -> DataFrame:
    """Subtract from each reading the mean of its node and calendar month over all years."""
    mean_sql = "avg({}) OVER (PARTITION BY node_id, month)".format
    return current_df.selectExpr("*", "month(date) AS month").selectExpr(
        "node_id",
        "date",
        *(f"{name} - {mean_sql(name)} AS {name}_anom" for name in VARIABLES),
    )


def min_max_scale_by_year(current_df: DataFrame) -> DataFrame:
    """Scale each reading to 0..1 using the minimum and maximum of its node and calendar year."""
    year_window = Window.partitionBy("node_id", "year")
    bounds_df = current_df.selectExpr("*", "year(date) AS year").select(
        "*",
        *(F.min(name).over(year_window).alias(f"{name}_low") for name in VARIABLES),
        *(F.max(name).over(year_window).alias(f"{name}_high") for name in VARIABLES),
    )
    return bounds_df.select(
        "node_id",
        "date",
        *(scaled(v, f"{v}_low", f"{v}_high").alias(f"{v}_scaled") for v in VARIABLES),
    )


def cross_join_days(
    df: DataFrame,
    days: Sequence[dt.date],
    key: str = "node_id",
    like: DataFrame | None = None,
) -> DataFrame:
    """Repeat each row once per day in a new ``date`` column; see ``spread`` for other arguments."""
    sequences = [
        f"sequence(DATE '{first}', DATE '{last}')"
        for first, last in get_contiguous_date_ranges(days)
    ]
    dates_sql = (
        f"concat({', '.join(sequences)})"
        if sequences
        else "CAST(array() AS ARRAY<DATE>)"
    )
    return spread(df, key, len(days), like).selectExpr(
        "*", f"explode({dates_sql}) AS date"
    )


@dataclass(frozen=True)
class Calendar:
    """The days for which a cube has readings, ascending. The date span bounds their number."""

    days: tuple[dt.date, ...]

    def nearest(self, day: dt.date) -> dt.date | None:
        """Return the stored day nearest to ``day``, breaking ties in favour of the later one."""
        index = bisect_left(self.days, day)
        candidates = reversed(self.days[max(index - 1, 0) : index + 1])
        return min(candidates, key=lambda candidate: abs(candidate - day), default=None)

    def nearest_column(self, date_col: str) -> Column:
        """Express ``nearest`` as a column: clamp to the closest contiguous range of stored days."""
        if not self.days:
            return lit(None).cast("date")
        ranges = [
            ((a - EPOCH).days, (b - EPOCH).days)
            for a, b in get_contiguous_date_ranges(self.days)
        ]
        starts, ends = (array_literal(bounds, "INT") for bounds in zip(*ranges))
        day_sql = f"unix_date({date_col})"
        return bucketize(
            day_sql,
            [(before[1] + after[0]) / 2 for before, after in pairwise(ranges)],
            then=f"date_from_unix_date(least(greatest({day_sql}, {starts}[i]), {ends}[i]))",
        )


class Cube:
    """Raw weather readings, with the derived views that lookups need.

    Precomputed views can be passed in to avoid recomputing them, and readings that are known to
    be ``deduplicated`` are used without a shuffle. For ``dropna_subset``, see the ``variables`` of
    ``having_any``.
    """

    def __init__(
        self,
        readings: DataFrame,
        normals: DataFrame | None = None,
        calendar: Calendar | None = None,
        deduplicated: bool = False,
        dropna_subset: Sequence[str] = (),
    ):
        self.readings = readings
        self._deduplicated = deduplicated
        self._useful = list(dropna_subset)
        self._normals = normals
        self._calendar = calendar

    @cached_property
    def periods(self) -> DataFrame:
        """The current readings, partitioned by ``repartition_by_period``."""
        return (
            repartition_by_period(self._latest) if self._deduplicated else self._latest
        )

    @cached_property
    def current(self) -> DataFrame:
        """The current readings, with no guaranteed partitioning."""
        return self._latest.drop(PERIOD)

    @property
    def versions(self) -> DataFrame:
        """Readings as already partitioned; a node-day's highest ``reading_id`` is current."""
        if self._deduplicated or self._useful:
            return self.current.withColumn("reading_id", lit(0))
        return self.readings

    def grouped(self, group: Column) -> DataFrame:
        """Return the current readings, partitioned by period and node ``group`` in one shuffle."""
        if self._deduplicated or self._useful:
            return repartition_by_period(self.current, group).drop(PERIOD)
        return current_readings_by_period(self.readings, group=group).drop(PERIOD)

    @cached_property
    def _latest(self) -> DataFrame:
        latest_df = (
            self.readings
            if self._deduplicated
            else current_readings_by_period(self.readings)
        )
        return (
            latest_df.dropna(how="all", subset=self._useful)
            if self._useful
            else latest_df
        )

    @cached_property
    def calendar(self) -> Calendar:
        if self._calendar is not None:
            return self._calendar
        dates_table = self.readings.select("date").distinct().toArrow()
        return Calendar(tuple(sorted(dates_table["date"].drop_null().to_pylist())))

    @property
    def has_stored_normals(self) -> bool:
        return self._normals is not None

    def normals(self, months: Iterable[int] = range(1, 13)) -> DataFrame:
        """Return ``(node_id, month, NAME_normal...)``, valid for the given calendar months."""
        months, normals = set(months), self._normals
        if normals is None:
            normals = monthly_normals(
                self.on(d for d in self.calendar.days if d.month in months)
            )
        elif len(months) < 12:
            normals = normals.filter(col("month").isin(sorted(months)))
        return normals.selectExpr(
            "node_id", "month", *(f"{v} AS {v}_normal" for v in VARIABLES)
        )

    def having_any(self, variables: Sequence[str]) -> "Cube":
        """Drop readings in which all ``variables`` are null, for callers that need only those.

        Every view of the result needs just these columns, so the views can share one shuffle.
        """
        return Cube(
            self.readings, self._normals, self.calendar, self._deduplicated, variables
        )

    def matching(self, keys_df: DataFrame) -> "Cube":
        """Filter to keys of ``node_id`` and ``date`` or ``month``, which must fit a broadcast."""
        with_month_df = self.readings.selectExpr("*", "month(date) AS month")
        return self._part(
            with_month_df.join(broadcast(keys_df), keys_df.columns, "semi").drop(
                "month"
            )
        )

    def around(self, keys_df: DataFrame) -> "Cube":
        """Filter to any number of ``(node_id, date)`` keys, allowing a few false positives."""
        key_hash = xxhash64("node_id", "date").alias("node_day")
        candidates_df, _ = sifted(
            self.readings.select("*", key_hash), keys_df.select(key_hash), "node_day"
        )
        return self._part(candidates_df.drop("node_day"))

    def _part(self, readings: DataFrame) -> "Cube":
        current_df = readings if self._deduplicated else current_readings(readings)
        return Cube(current_df, self._normals, self.calendar, deduplicated=True)

    def leading_up_to(self, dates: Iterable[dt.date], window: int) -> "Cube":
        """Restrict the scan to the days needed to compute trailing means for ``dates``."""
        matched_days = {self.calendar.nearest(day) for day in dates} - {None}
        required_days = {
            day - lag * ONE_DAY for day in matched_days for lag in range(window)
        }
        normals = (
            monthly_normals(self.current) if self._normals is None else self._normals
        )
        return self._during(required_days, normals)

    def matched_days(self, dates: Iterable[dt.date]) -> DataFrame:
        """Return one row ``(date, matched_date)`` per requested date."""
        matches = [(day, self.calendar.nearest(day)) for day in sorted(set(dates))]
        return create_local_df(
            self.current.sparkSession, matches, "date DATE, matched_date DATE"
        )

    def snapshots(
        self,
        dates: Sequence[dt.date],
        nodes_df: DataFrame | None = None,
        monthly_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return, per requested ``date``, the readings of the nearest stored day, ``matched_date``.

        With ``nodes_df``, each of its rows appears on every date, with nulls if it has no reading.
        ``monthly_df`` adds columns, joined on ``node_id`` and the calendar ``month`` of the date.
        """
        required_days = {self.calendar.nearest(day) for day in dates} - {None}
        if nodes_df is not None:
            return self._during(required_days)._at_nodes(dates, nodes_df, monthly_df)
        readings = self.on(required_days).withColumnRenamed("date", "matched_date")
        matched_df = readings.join(broadcast(self.matched_days(dates)), "matched_date")
        if monthly_df is None:
            return matched_df
        with_month_df = matched_df.selectExpr("*", "month(date) AS month")
        return with_month_df.join(monthly_df, ["node_id", "month"], "left")

    def _at_nodes(
        self,
        dates: Sequence[dt.date],
        nodes_df: DataFrame,
        monthly_df: DataFrame | None,
    ) -> DataFrame:
        """Return ``snapshots`` for the given nodes, shuffling only one row per node and period.

        Each reading covers the days up to the next one, and a period's first reading also covers
        the days before it, so gaps are filled with null rows within the readings' partitions.
        """
        matches = ((self.calendar.nearest(day), day.month) for day in dates)
        period_months = {
            (day.year * 12 + day.month if day else 0, month) for day, month in matches
        }
        structs_sql = ", ".join(
            f"struct({period}, {month})" for period, month in sorted(period_months)
        )
        months_sql = f"inline(CAST(array({structs_sql}) AS ARRAY<STRUCT<{PERIOD}: INT, month: INT>>))"
        node_periods_df = spread(nodes_df, "node_id", len(period_months)).selectExpr(
            "*", months_sql
        )
        if monthly_df is not None:
            monthly_attrs_df = monthly_df.drop(*set(nodes_df.columns) - {"node_id"})
            node_periods_df = node_periods_df.join(
                monthly_attrs_df, ["node_id", "month"], "left"
            )
        requested_dates_df = self.matched_days(dates).selectExpr(
            "*", f"{period_sql('matched_date')} AS {PERIOD}", "month(date) AS month"
        )
        value_cols = self.periods.drop(*NODE_PERIOD_KEY, "date").columns
        over_clause = f"OVER (PARTITION BY node_id, {PERIOD} ORDER BY date)"
        readings = self.periods.selectExpr(
            *(*NODE_PERIOD_KEY, *value_cols, "date AS day"),
            *(
                f"lag(date) {over_clause} AS day_before",
                f"lead(date) {over_clause} AS day_after",
            ),
        )
        attribute_cols = (
            (nodes_df if monthly_df is None else node_periods_df)
            .drop(*NODE_PERIOD_KEY)
            .columns
        )
        return (
            node_periods_df.join(readings, NODE_PERIOD_KEY, "left")
            .join(broadcast(requested_dates_df), [PERIOD, "month"])
            .filter("day_before IS NULL OR matched_date >= day")
            .filter("day_after IS NULL OR matched_date < day_after")
            .selectExpr(
                *("node_id", "matched_date", *attribute_cols, "date"),
                *(
                    f"IF(day = matched_date, {name}, NULL) AS {name}"
                    for name in value_cols
                ),
            )
        )

    def on(self, days: Iterable[dt.date]) -> DataFrame:
        """Return current readings covering at least the given stored days."""
        return self._during(days).current

    def _during(
        self, days: Iterable[dt.date], normals: DataFrame | None = None
    ) -> "Cube":
        readings = self._readings_on(days)
        return Cube(readings, normals, self.calendar, self._deduplicated, self._useful)

    def _readings_on(self, days: Iterable[dt.date]) -> DataFrame:
        """Filter to ``days``, unless they cover most of the cube, so consumers share a shuffle."""
        days = set(days)
        if 2 * len(days) > len(self.calendar.days):
            return self.readings
        return self.readings.filter(build_date_range_filter("date", days))
