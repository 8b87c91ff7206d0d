"""Structured Streaming jobs over the weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from gridrisk.domain import TRAILING_DAYS, TRAILING_MEAN_COLUMNS, VARIABLES
from gridrisk.functions.weather import fire_weather_index
from gridrisk.operators.cube import (
    current_readings_by_period,
    current_readings,
    expand_months_to_periods,
)
from gridrisk.operators.quality import OUT_OF_RANGE, any_null_sql
from gridrisk.operators.risk import node_conditions, scored
from gridrisk.schemas import DATE, DOUBLE, INT, LONG, make_schema
from gridrisk.session import get_shuffle_partitions
from gridrisk.sources.catalog import Catalog
from gridrisk.sources.outputs import PARTITION_BY_DAY, PARTITION_BY_MONTH, Table
from gridrisk.streaming.batches import (
    is_batch_pending,
    count_with_repeats,
    follow,
    get_affected_partitions,
)
from gridrisk.territory import Territory
from gridrisk.workspace import briefly_materialized, resolve_output_folder

# A reading is late if it arrives more than this many days after its observation date.
ON_TIME_DAYS = 1

LIVE_SCORES_SCHEMA = make_schema(node_id=LONG, date=DATE, reading_id=LONG, prob=DOUBLE)
FEED_QUALITY_SCHEMA = make_schema(
    received_day=DATE,
    n_rows=LONG,
    readings=LONG,
    late=LONG,
    incomplete=LONG,
    out_of_range=LONG,
)
LATEST_WEATHER_SCHEMA = make_schema(
    node_id=LONG,
    date=DATE,
    days=INT,
    **dict.fromkeys((*TRAILING_MEAN_COLUMNS, "fwi", f"fwi_{TRAILING_DAYS}d"), DOUBLE),
)


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Score incoming readings and upsert them into a live table; corrections replace older scores.

    Static node features and normals are persisted on the first run and never refreshed. Each
    micro-batch overwrites the partitions it affects. These are monthly, or daily if the table was
    created with ``by_day``, which suits large grids.
    """
    territory = Territory(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    scores_table = Table(spark, out_dir, "live_risk", LIVE_SCORES_SCHEMA)
    scores_table.layout = scores_table.layout or (
        PARTITION_BY_DAY if by_day else PARTITION_BY_MONTH
    )
    conditions_table = Table(spark, out_dir, "node_conditions")
    if not conditions_table.exists:
        conditions_table.write(
            node_conditions(territory.static_nodes, territory.cube.normals())
        )
    model = territory.risk_model

    def upsert_batch(readings: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(scores_table, batch_id):
            return
        latest_df = scored(
            current_readings_by_period(readings),
            expand_months_to_periods(conditions_table.read(), readings),
            model,
        )
        latest_df = latest_df.select(*LIVE_SCORES_SCHEMA.names)
        if scores_table.exists:
            existing_df = scores_table.read(
                get_affected_partitions(scores_table, readings)
            )
            latest_df = current_readings(existing_df.union(latest_df), ["prob"])
        scores_table.replace_partitions(latest_df, batch=batch_id)

    stream = territory.tables.stream("climate_readings", files_per_batch)
    follow(stream, upsert_batch, out_dir, scores_table.name, every)
    return scores_table.read()


def compute_latest_windows(readings: DataFrame) -> DataFrame:
    """Compute each node's means and indices for the seven-day window ending on its latest ``date``.

    Each day in the window falls on a different weekday, so only the latest reading per node and
    weekday is needed. This is a plain aggregation with fixed-size state, so it also runs on streams.
    """
    reading_struct = f"struct(date, reading_id, {', '.join(VARIABLES)})"
    latest_per_slot = (
        f"max({reading_struct}) FILTER (WHERE slot = {slot})"
        for slot in range(TRAILING_DAYS)
    )
    mean_exprs = (
        f"try_divide(aggregate(array_compact(week.{variable}), 0D, (sum, value) -> sum + value),"
        f" size(array_compact(week.{variable}))) AS {mean_column}"
        for variable, mean_column in zip(VARIABLES, TRAILING_MEAN_COLUMNS)
    )
    return (
        readings.selectExpr("*", f"pmod(unix_date(date), {TRAILING_DAYS}) AS slot")
        .groupBy("node_id")
        .agg(expr(f"array_compact(array({', '.join(latest_per_slot)})) AS slots"))
        .selectExpr("*", "array_max(slots) AS last")
        .selectExpr(
            "*",
            f"filter(slots, s -> datediff(last.date, s.date) < {TRAILING_DAYS}) week",
        )
        .selectExpr("node_id", "last.*", "size(week) AS days", *mean_exprs)
        .select("*", fire_weather_index(), fire_weather_index(f"_{TRAILING_DAYS}d"))
        .select(*LATEST_WEATHER_SCHEMA.names)
    )


def stream_rolling_fwi(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a live table of each node's latest seven-day weather and fire weather index.

    The bucket count is fixed to the first run's number of shuffle partitions. Each micro-batch
    overwrites only the buckets that contain its nodes.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    layout = {"bucket": f"pmod(xxhash64(node_id), {get_shuffle_partitions(spark)})"}
    weather_table = Table(spark, out_dir, "live_fire_weather", LATEST_WEATHER_SCHEMA)
    weather_table.layout = weather_table.layout or layout

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Compute the updates even for a replayed batch, because doing so advances Spark's state.
        with briefly_materialized(updates_df) as changed_df:
            if is_batch_pending(weather_table, batch_id):
                existing_df = weather_table.read(
                    get_affected_partitions(weather_table, changed_df)
                    if weather_table.exists
                    else []
                )
                unchanged_df = existing_df.join(changed_df, "node_id", "anti")
                weather_table.replace_partitions(
                    unchanged_df.union(changed_df), batch=batch_id
                )

    stream = Catalog(spark, data_dir).stream("climate_readings", files_per_batch)
    follow(
        compute_latest_windows(stream), upsert_batch, out_dir, weather_table.name, every
    )
    return weather_table.read()


def stream_climate_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track weather feed quality by arrival day: volume, duplicates, late and invalid readings."""
    out_dir = resolve_output_folder(spark, out_dir)
    metrics_table = Table(spark, out_dir, "live_feed_quality", FEED_QUALITY_SCHEMA)
    # Duplicates share an arrival time, so a batch only needs the ids seen on its own arrival days.
    dedup_keys = ["received_day", "reading_id"]
    layout = {"received": "trunc(received_day, 'month')"}
    seen_table = Table(spark, out_dir, "seen_readings", layout=layout)
    quality_checks = {
        "late": f"datediff(received_day, date) > {ON_TIME_DAYS}",
        "incomplete": any_null_sql(VARIABLES),
        "out_of_range": f"({' OR '.join(OUT_OF_RANGE.values())}) IS TRUE",
    }
    metrics = {
        "n_rows": ("sum", "copies"),
        "readings": ("sum", "int(is_new)"),
        **{check: ("sum", f"int(is_new AND {check})") for check in quality_checks},
    }

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        readings = (
            batch_df.selectExpr("*", "date(received_at) AS received_day")
            .groupBy(
                *dedup_keys,
                *(expr(sql).alias(name) for name, sql in quality_checks.items()),
            )
            .agg(count("*").alias("copies"))
        )
        count_with_repeats(
            readings,
            dedup_keys,
            batch_id,
            seen_table,
            metrics_table,
            ["received_day"],
            metrics,
        )

    stream = Catalog(spark, data_dir).stream("climate_readings", files_per_batch)
    follow(stream, update_metrics, out_dir, metrics_table.name, every)
    return metrics_table.read()
