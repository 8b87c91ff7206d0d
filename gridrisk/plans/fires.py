"""Fire event enrichment (weather, land use, municipality) and time-series aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, lit, when, year

from gridrisk.domain import ANOMALY_COLUMNS, TRAILING_DAYS, VARIABLES
from gridrisk.functions.numeric import scaled
from gridrisk.functions.weather import severity
from gridrisk.operators.enrich import with_municipality, with_weather
from gridrisk.operators.joins import lookup, with_global_min_max, with_global_aggregates
from gridrisk.operators.ordering import with_running_totals, with_row_index
from gridrisk.operators.polygons import Boundaries
from gridrisk.operators.raster import DEFAULT_TILE_SIZE
from gridrisk.session import create_local_df
from gridrisk.stored_places import store_cover, store_tiles
from gridrisk.territory import Territory
from gridrisk.workspace import materialized, resolve_output_folder

FIRE_KEY = ["event_id"]


def _join_fire_weather(
    territory: Territory, window: int | None = None, anomalies: bool = False
) -> DataFrame:
    territory.prepare("calendar", "axes")
    return with_weather(
        territory.fires, FIRE_KEY, territory.cube, territory.grid, window, anomalies
    )


def fire_day_climate(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Return the ignition-day weather and fire weather index (FWI) at each fire's nearest node."""
    weather = _join_fire_weather(Territory(spark, data_dir, prepared_dir))
    return weather.select("event_id", "node_id", "matched_date", *VARIABLES, "fwi")


def fire_rolling_climate(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    window: int = TRAILING_DAYS,
) -> DataFrame:
    """Return each fire's trailing weather averages up to ignition, and the FWI derived from them."""
    weather = _join_fire_weather(Territory(spark, data_dir, prepared_dir), window)
    return weather.select(
        "event_id", *(f"{name}_{window}d" for name in (*VARIABLES, "fwi"))
    )


def fire_anomalies(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Return each fire's weather anomalies relative to the monthly normals for its location."""
    weather = _join_fire_weather(
        Territory(spark, data_dir, prepared_dir), anomalies=True
    )
    return weather.select("event_id", *ANOMALY_COLUMNS)


def fire_land_use(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Look up the raster pixel and land-use class at each fire's location."""
    territory = Territory(spark, data_dir, prepared_dir)
    enriched = territory.raster.with_land_use(territory.fires, FIRE_KEY)
    return enriched.select("event_id", "row_idx", "col_idx", "code", "land_use")


def fire_municipality(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Join each fire to the municipality that strictly contains it, including its statistics."""
    territory = Territory(spark, data_dir, prepared_dir)
    fires = territory.fires.select(*FIRE_KEY, "lat", "lon")
    enriched = with_municipality(
        fires, FIRE_KEY, territory.boundaries, territory.statistics
    )
    return enriched.drop("lat", "lon")


def fire_land_use_by_tiles(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    side: int = DEFAULT_TILE_SIZE,
) -> DataFrame:
    """Write the raster as array tiles and use them to look up each fire's land use.

    Downstream jobs can reuse the tiles by passing ``out_dir`` as their ``prepared_dir``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store_tiles(Territory(spark, data_dir).raster, out_dir, side)
    return fire_land_use(spark, data_dir, prepared_dir=out_dir)


def fire_municipality_by_cover(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, halvings: int = 1
) -> DataFrame:
    """Write a quadtree cover of the boundaries and use it to assign fires to municipalities.

    Only points near a boundary are tested against polygon edges. Downstream jobs can reuse the
    cover by passing ``out_dir`` as their ``prepared_dir``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    features = Territory(spark, data_dir).tables.read_verbatim("municipalities")
    store_cover(Boundaries.covered(features, halvings), out_dir)
    return fire_municipality(spark, data_dir, prepared_dir=out_dir)


def fire_severity_index(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Compute a severity index from ignition-day weather, min-max scaled across all fires."""
    weather_cols = ["temperature", "humidity", "wind_speed"]
    weather = _join_fire_weather(Territory(spark, data_dir, prepared_dir))
    weather = materialized(weather.select(*FIRE_KEY, *weather_cols).dropna())
    scaled_cols = (
        scaled(c, f"{c}_low", f"{c}_high").alias(f"{c}_scaled") for c in weather_cols
    )
    return (
        with_global_min_max(weather, weather_cols)
        .select(*FIRE_KEY, *scaled_cols)
        .withColumn("severity", severity(*(f"{c}_scaled" for c in weather_cols)))
    )


def fire_day_context(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Rank each fire's node by temperature and humidity among all nodes on the same day.

    Each day's distinct values are ranked once and joined to the fires by value, which avoids a
    many-to-many join of fires and nodes on date.
    """
    territory = Territory(spark, data_dir, prepared_dir)
    weather_cols = ["temperature", "humidity"]
    fires = (
        _join_fire_weather(territory)
        .select(*FIRE_KEY, "matched_date", *weather_cols)
        .dropna()
    )
    readings = territory.cube.current.selectExpr(
        "date AS matched_date", *weather_cols
    ).dropna()
    # Negate humidity so that "cooler" and "damper" both count values below the fire's value.
    unpivot_expr = "stack(2, true, temperature, false, -humidity) AS (heat, value)"
    partition_cols = ["matched_date", "heat"]
    counts = (
        readings.selectExpr("matched_date", unpivot_expr)
        .groupBy(*partition_cols, "value")
        .count()
    )
    ranks = with_running_totals(
        materialized(counts), "value", ["count"], partition_cols, ranged=["value"]
    ).select(
        *partition_cols,
        "value",
        expr("count_total AS nodes"),
        expr("count_so_far - count AS below"),
        when(col("heat"), scaled("value", "value_low", "value_high"))
        .otherwise(scaled("-value", "-value_high", "-value_low"))
        .alias("level"),
    )
    fire_values = fires.selectExpr(*FIRE_KEY, "matched_date", unpivot_expr)
    return (
        lookup(
            fire_values,
            ranks,
            [*partition_cols, "value"],
            FIRE_KEY,
            "inner",
            costly=True,
        )
        .groupBy(*FIRE_KEY, "matched_date")
        .agg(
            expr("max(nodes) AS nodes"),
            expr("max(IF(heat, below, NULL)) AS cooler"),
            expr("max(IF(heat, NULL, below)) AS damper"),
            expr("max(IF(heat, level, NULL)) AS temperature_scaled"),
            expr("max(IF(heat, NULL, level)) AS humidity_scaled"),
        )
    )


def fire_day_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    positions: Sequence[int] = (10, 200),
) -> DataFrame:
    """Return the full temperature and humidity grids on the dates of selected fires, for plotting.

    ``positions`` selects the fires by row index in date order.
    """
    territory = Territory(spark, data_dir, prepared_dir)
    dated_fires = territory.fires.filter("date IS NOT NULL").selectExpr(
        "event_id", "date", "lat AS fire_lat", "lon AS fire_lon"
    )
    selected_fires = with_row_index(dated_fires, "date", "event_id").filter(
        col("position").isin(*positions)
    )
    fire_rows = selected_fires.collect()
    snapshots = territory.cube.snapshots(
        [fire.date for fire in fire_rows], territory.grid.nodes
    )
    return snapshots.join(
        broadcast(create_local_df(spark, fire_rows, selected_fires.schema)), "date"
    ).selectExpr(
        "position",
        *dated_fires.columns,
        "matched_date",
        *territory.grid.nodes.columns,
        "double(temperature) AS temperature",
        "double(humidity) AS humidity",
    )


def build_fire_timeline(fires: DataFrame) -> DataFrame:
    """Return the fire count, running total and year index for each day from first to last fire."""
    daily_counts = (
        fires.filter("date IS NOT NULL").groupBy("date").agg(count("*").alias("fires"))
    )
    date_spine = daily_counts.selectExpr(
        "explode(sequence(min(date), max(date))) AS date"
    )
    filled_counts = date_spine.join(daily_counts, "date", "left").fillna(0, ["fires"])
    totals = with_running_totals(filled_counts, "date", ["fires"], bucket=year("date"))
    return with_global_aggregates(
        totals, "sort_array(collect_set(year(date))) years", of=daily_counts
    ).selectExpr(
        "date",
        "fires",
        "fires_so_far",
        "int(nullif(array_position(years, year(date)), 0) - 1) AS year_index",
    )


def fire_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and cumulative fire counts, including days with no fires."""
    return build_fire_timeline(Territory(spark, data_dir).fires)


def approx_fire_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and estimate distinct fires and median area and duration, yearly and overall."""
    fires = (
        Territory(spark, data_dir)
        .fires.filter("date IS NOT NULL")
        .selectExpr(
            "*", "IF(lat + lon IS NULL, NULL, xxhash64(date, lat, lon)) AS fire"
        )
    )
    agg_exprs = [
        expr("count(*) AS reports"),
        expr("hll_sketch_estimate(hll_sketch_agg(fire, 14)) AS distinct_fires"),
        expr("percentile_approx(burned_area_ha, 0.5, 1000) AS median_area"),
        expr("double(percentile_approx(duration_days, 0.5, 1000)) AS median_duration"),
    ]
    yearly = fires.groupBy(expr("string(year(date)) AS period")).agg(*agg_exprs)
    return yearly.union(fires.agg(lit("all"), *agg_exprs))
