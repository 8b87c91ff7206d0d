"""Jobs that use only the weather cube: normals, trailing means, anomalies, slices and profiles."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    month,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from gridrisk.domain import (
    FIRE_SEASON_MONTHS,
    FIRE_WEATHER_VARIABLES,
    TRAILING_DAYS,
    VARIABLES,
)
from gridrisk.functions.dates import days_between, in_months
from gridrisk.functions.numeric import scaled
from gridrisk.functions.sql import array_literal
from gridrisk.functions.weather import fire_weather_index, seasonal_wave, severity
from gridrisk.operators import cube as cubes
from gridrisk.operators.correlation import line_fits
from gridrisk.operators.joins import with_global_min_max
from gridrisk.operators.smoothing import gaussian_smooth
from gridrisk.session import create_local_df
from gridrisk.stored_cube import StoredCube
from gridrisk.territory import Territory
from gridrisk.workspace import resolve_output_folder

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
SNAPSHOT_DATES = (dt.date(2020, 1, 15), dt.date(2020, 7, 15))

# Two contrasting locations, as (lat, lon): one in the north-east and one in the south-west.
PLACES = {"A": (44.0, 16.0), "B": (37.0, 8.0)}


def monthly_climatology(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute and store the long-term mean of each variable per node and calendar month.

    If ``out_dir`` contains a stored cube, the means are computed from that cube.
    """
    stored_cube = StoredCube(spark, resolve_output_folder(spark, out_dir))
    if stored_cube.table.exists:
        return stored_cube.renew_normals()
    normals = cubes.monthly_normals(Territory(spark, data_dir).cube.current)
    return stored_cube.normals.write(normals).read()


def rolling_climate_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    window: int = TRAILING_DAYS,
) -> DataFrame:
    """Compute each variable's trailing mean per reading; missing days do not extend the window."""
    readings = Territory(spark, data_dir, prepared_dir).cube.current
    return cubes.with_trailing_means(readings, window).drop("reading_id", *VARIABLES)


def fwi_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    window: int = TRAILING_DAYS,
) -> DataFrame:
    """Compute the fire weather index from each reading and from its trailing means."""
    means = cubes.with_trailing_means(
        Territory(spark, data_dir, prepared_dir).cube.current, window
    )
    return means.select(
        "node_id", "date", fire_weather_index(), fire_weather_index(f"_{window}d")
    )


def anomaly_grid(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Compute each reading's deviation from the node's normal for that calendar month."""
    return cubes.compute_anomalies(
        Territory(spark, data_dir, prepared_dir).cube.current
    )


def node_year_series(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Min-max scale readings to 0..1 per node and year, for comparing seasonal patterns."""
    return cubes.min_max_scale_by_year(
        Territory(spark, data_dir, prepared_dir).cube.current
    )


def densify_cube(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Expand the cube to every node and day in its date range, flagging missing readings."""
    territory = Territory(spark, data_dir, prepared_dir)
    min_date, max_date = territory.cube.readings.selectExpr(
        "min(date)", "max(date)"
    ).first()
    days = days_between(min_date, max_date) if min_date else []
    # Add a null placeholder per node and day; deduplication prefers any real reading over it.
    placeholders = cubes.cross_join_days(territory.grid.nodes.select("node_id"), days)
    padded = territory.cube.readings.unionByName(placeholders, allowMissingColumns=True)
    return cubes.current_readings(padded).selectExpr(
        "node_id", "date", "reading_id IS NOT NULL AS delivered", *VARIABLES
    )


def smoothed_climate_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    sigma: float = 2.0,
) -> DataFrame:
    """Apply spatial Gaussian smoothing to each stored day's weather; ``sigma`` is in grid cells."""
    territory = Territory(spark, data_dir, prepared_dir).prepare("calendar", "axes")
    return gaussian_smooth(territory.cube, territory.grid, sigma)


def season_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    dates: Sequence[dt.date] = SNAPSHOT_DATES,
    variables: Sequence[str] = ("temperature", "wind_speed"),
) -> DataFrame:
    """Return full-grid snapshots with a shared value range per variable for side-by-side maps."""
    territory = Territory(spark, data_dir, prepared_dir)
    snapshots = territory.cube.snapshots(dates, territory.grid.nodes.select("node_id"))
    variable_structs = (
        f"struct('{v}' variable, double({v}) value, double({v}_low) low, double({v}_high) high)"
        for v in variables
    )
    return (
        with_global_min_max(snapshots, variables, of=territory.cube.snapshots(dates))
        .selectExpr("*", f"inline(array({', '.join(variable_structs)}))")
        .select("date", "variable", "node_id", "matched_date", "value", "low", "high")
    )


def point_year_series(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    places: Mapping[str, tuple[float, float]] = PLACES,
    year: int = 2018,
) -> DataFrame:
    """Return a year of daily weather at each place's nearest node, each series scaled to 0..1."""
    territory = Territory(spark, data_dir, prepared_dir).prepare("calendar", "axes")
    rows = [(name, float(lat), float(lon)) for name, (lat, lon) in places.items()]
    points = create_local_df(spark, rows, "place STRING, lat DOUBLE, lon DOUBLE")
    nearest_nodes = territory.grid.with_nearest_node(points, ["place"]).select(
        "place", "node_id"
    )
    # Collect the few node ids so the filter can be pushed down to the scan.
    node_rows = nearest_nodes.collect()
    days = [day for day in territory.cube.calendar.days if day.year == year]
    node_filter = col("node_id").isin([row.node_id for row in node_rows])
    window = Window.partitionBy("place", "variable")
    return (
        cubes.cross_join_days(
            create_local_df(spark, node_rows, nearest_nodes.schema), days
        )
        .join(territory.cube.on(days).filter(node_filter), ["node_id", "date"], "left")
        .unpivot(["place", "date", "node_id"], list(VARIABLES), "variable", "value")
        .selectExpr("place", "date", "variable", "node_id", "double(value) AS value")
        .withColumns(
            {"low": F.min("value").over(window), "high": F.max("value").over(window)}
        )
        .withColumn("scaled", scaled("value", "low", "high"))
        .drop("low", "high")
    )


def seasonal_fit(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Fit a baseline and amplitude per node and variable by regressing on the annual sine wave."""
    variable_structs = (
        struct(
            lit(position).alias("position"),
            seasonal_wave("date", name).alias("x"),
            col(name).alias("y"),
        )
        for position, name in enumerate(VARIABLES)
    )
    points = Territory(spark, data_dir, prepared_dir).cube.current.select(
        "node_id", inline(array(*variable_structs))
    )
    return line_fits(points, ["node_id", "position"], min_span=1e-9).selectExpr(
        "node_id",
        f"{array_literal(VARIABLES, 'STRING')}[position] AS variable",
        "n",
        "intercept AS base",
        "slope AS amplitude",
        "r",
    )


def compute_day_weights(readings: DataFrame) -> DataFrame:
    """Compute the spatial means, fire ``risk`` and normalised ``weight`` of each stored day."""
    cols = FIRE_WEATHER_VARIABLES
    daily_means = readings.groupBy("date").agg(
        *(avg(name).alias(name) for name in cols)
    )
    # There is now one row per calendar day, so the unpartitioned windows below stay small.
    min_max_df = daily_means.selectExpr(
        "*",
        *(
            f"{agg}({name}) OVER () AS {name}_{agg}"
            for name in cols
            for agg in ("min", "max")
        ),
    )
    levels = min_max_df.withColumns(
        {f"{v}_level": scaled(v, f"{v}_min", f"{v}_max") for v in cols}
    )
    fire_weather = severity(
        "temperature_level", "humidity_level", "wind_speed_level"
    ) * expr("1 - precipitation_level")
    risk = zeroifnull(when(in_months("date", FIRE_SEASON_MONTHS), fire_weather))
    return (
        levels.select("date", *cols, risk.alias("risk"))
        .selectExpr("*", "try_divide(risk, sum(risk) OVER ()) AS weight")
        .selectExpr("*", "sum(weight) OVER (ORDER BY date) AS cumulative")
    )


def daily_risk_weights(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Return each day's territory-wide fire weather risk as weights that sum to 1."""
    return compute_day_weights(Territory(spark, data_dir, prepared_dir).cube.current)


def approx_climate_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles per variable and calendar month, with bounded rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    variable_structs = (
        struct(
            lit(name).alias("variable"),
            count(name).alias("n"),
            percentile_approx(name, quantiles, round(1 / rank_error)).alias("values"),
        )
        for name in VARIABLES
    )
    return (
        Territory(spark, data_dir, prepared_dir)
        .cube.current.groupBy(month("date").alias("month"))
        .agg(array(*variable_structs).alias("variables"))
        .selectExpr("month", "inline(variables)")
        .selectExpr("*", "posexplode(values) AS (position, value)")
        .selectExpr(
            "variable",
            "month",
            f"{array_literal(percentiles, 'INT')}[position] AS percentile",
            "n",
            "double(value) AS value",
        )
    )
