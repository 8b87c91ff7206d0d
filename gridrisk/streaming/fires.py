"""Streaming jobs that process incoming fire reports."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from gridrisk.domain import DATE_LOCATION_COLUMNS, TRAILING_DAYS
from gridrisk.operators.cube import Cube
from gridrisk.operators.enrich import filter_located_points, should_prefilter
from gridrisk.operators.node_series import NodeSeries
from gridrisk.operators.quality import any_null_sql
from gridrisk.schemas import (
    DATE,
    FIRE_EVENTS_SCHEMA,
    FIRE_FEATURES_SCHEMA,
    INT,
    LONG,
    STRING,
    make_schema,
)
from gridrisk.session import run_concurrently
from gridrisk.sources.outputs import Table
from gridrisk.streaming.batches import is_batch_pending, count_with_repeats, follow
from gridrisk.territory import Territory
from gridrisk.workspace import materialized, resolve_output_folder

FIRE_HISTORY_SCHEMA = make_schema(
    municipality_id=STRING, year=INT, reports=LONG, fires=LONG, last_fire=DATE
)

# Below this many reports, the required days fit in a typical broadcast, so a batch can use
# precomputed normals and skip most readings.
BACKLOG_REPORTS = 100_000


def stream_fire_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich incoming fire reports and quarantine those missing a date or location.

    Normals and boundaries are prepared once. A batch reads only the days that its fires need. If
    that is most of the cube, as with a backlog, their normals are computed in the same scan.
    """
    territory = Territory(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    features_table = Table(spark, out_dir, "live_fire_features", FIRE_FEATURES_SCHEMA)
    quarantine_table = Table(spark, out_dir, "unlocated_fires", FIRE_EVENTS_SCHEMA)
    source_cube = territory.prepare("calendar", "axes").cube
    territory.boundaries, _ = run_concurrently(
        spark,
        lambda: territory.boundaries.stored(),
        lambda: territory.prepare("raster"),
    )

    @cache
    def get_cube_with_normals() -> Cube:
        normals_df = materialized(
            NodeSeries(source_cube, territory.grid).monthly_normals()
        )
        return Cube(
            source_cube.readings, normals=normals_df, calendar=source_cube.calendar
        )

    def get_cube_for_batch(fires_df: DataFrame) -> Cube:
        counts_by_date = dict(fires_df.groupBy("date").count().collect())
        num_reports = sum(counts_by_date.values())
        if (
            num_reports >= BACKLOG_REPORTS
            and not should_prefilter(
                source_cube, territory.grid, num_reports * TRAILING_DAYS
            )
            and source_cube.leading_up_to(counts_by_date, TRAILING_DAYS).readings
            is source_cube.readings
        ):
            return source_cube
        return get_cube_with_normals().leading_up_to(counts_by_date, TRAILING_DAYS)

    def apply_batch(reports_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(quarantine_table, batch_id):
            quarantine_table.append(
                reports_df.filter(any_null_sql(DATE_LOCATION_COLUMNS)), batch=batch_id
            )
        if is_batch_pending(features_table, batch_id):
            fires_df = filter_located_points(reports_df).drop("reported_at")
            territory.cube = get_cube_for_batch(fires_df)
            features_table.append(
                territory.with_features(fires_df, ["event_id"]), batch=batch_id
            )

    stream_df = territory.tables.stream("fire_events", files_per_batch)
    follow(stream_df, apply_batch, out_dir, features_table.name, every)
    return features_table.read()


def stream_fire_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running counts of reports and deduplicated fires per municipality and year."""
    territory = Territory(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    history_table = Table(spark, out_dir, "live_fire_history", FIRE_HISTORY_SCHEMA)
    layout = {"burned": "trunc(date, 'month')"}
    ledger_table = Table(spark, out_dir, "seen_fires", layout=layout, sort_by=["date"])
    boundaries = territory.boundaries.stored()
    metrics = {
        "reports": ("sum", "reports"),
        "fires": ("sum", "int(is_new)"),
        "last_fire": ("max", "date"),
    }

    def apply_batch(reports_df: DataFrame, batch_id: int) -> None:
        fires_df = (
            filter_located_points(reports_df)
            .groupBy(*DATE_LOCATION_COLUMNS)
            .agg(count("*").alias("reports"))
        )
        geocoded_df = boundaries.containing(fires_df, fires_df.columns).withColumn(
            "year", year("date")
        )
        group_cols = ["municipality_id", "year"]
        count_with_repeats(
            geocoded_df,
            DATE_LOCATION_COLUMNS,
            batch_id,
            ledger_table,
            history_table,
            group_cols,
            metrics,
        )

    stream_df = territory.tables.stream("fire_events", files_per_batch)
    follow(stream_df, apply_batch, out_dir, history_table.name, every)
    return history_table.read()
