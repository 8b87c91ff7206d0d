"""Enrich points, uniquely identified by ``key``, with weather and municipal statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, month, when

from gridrisk.domain import (
    ANOMALY_COLUMNS,
    MUNICIPALITY_ATTRIBUTES,
    DATE_LOCATION_COLUMNS,
    TRAILING_DAYS,
    VARIABLES,
)
from gridrisk.functions.weather import fire_weather_index
from gridrisk.operators.bucketed_cube import BucketedCube
from gridrisk.operators.cube import (
    NODE_PERIOD_KEY,
    PERIOD,
    Cube,
    period_sql,
    validate_window,
)
from gridrisk.operators.grid import Grid
from gridrisk.operators.joins import estimate_table_bytes, fits_broadcast, lookup
from gridrisk.operators.node_series import NodeSeries
from gridrisk.operators.polygons import Boundaries
from gridrisk.operators.sieve import BITMAP_WORDS

_GRID_INDEX_KEY = ["lat_idx", "lon_idx"]
_REQUEST_KEY = [*_GRID_INDEX_KEY, "date"]
_NODE_REQUEST_KEY = ["node_id", *_REQUEST_KEY]
_MONTH_SQL = "month(date) AS month"

# Approximate number of readings aggregated into one monthly normal.
READINGS_PER_NORMAL = 300

# Prefilter only if the fractions of node-days requested and of bitmap bits set are at most this.
SIFTED_SHARE = 0.2


def filter_located_points(points: DataFrame) -> DataFrame:
    """Return the points that have a date and both coordinates."""
    return points.dropna(subset=list(DATE_LOCATION_COLUMNS))


def deduplicate_statistics(statistics: DataFrame) -> DataFrame:
    """Deduplicate by municipality id, keeping all attributes of the first row in file order."""
    first_values = (
        expr(f"min_by({name}, row_id) AS {name}") for name in MUNICIPALITY_ATTRIBUTES
    )
    return (
        statistics.filter("municipality_id IS NOT NULL")
        .groupBy("municipality_id")
        .agg(*first_values)
    )


def with_municipality(
    points: DataFrame,
    key: Sequence[str],
    boundaries: Boundaries,
    statistics: DataFrame,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Add ``feature_id``, ``municipality_id`` and its attributes; null for unmatched points.

    Pass ``onto`` to enrich a wider DataFrame of the same points while keeping its extra columns
    out of the spatial join.
    """
    matches = boundaries.containing(points, key)
    assigned = (points if onto is None else onto).join(matches, list(key), "left")
    attributes = deduplicate_statistics(statistics)
    enriched = lookup(assigned, attributes, ["municipality_id"], key, costly=True)
    return enriched.select(*assigned.columns, *MUNICIPALITY_ATTRIBUTES)


def with_anomalies(weather: DataFrame, normals: DataFrame) -> DataFrame:
    """Add the node's ``normals`` for the month of ``date``, and the anomalies ``NAME_anom``.

    If the normals are keyed by ``PERIOD``, weather already partitioned by it is not reshuffled.
    """
    if PERIOD in normals.columns:
        return with_anomalies_from_normals(
            weather.join(normals, NODE_PERIOD_KEY, "left")
        )
    with_month = (
        weather
        if "month" in weather.columns
        else weather.withColumn("month", month("date"))
    )
    return with_anomalies_from_normals(
        with_month.join(normals, ["node_id", "month"], "left")
    )


def with_anomalies_from_normals(weather: DataFrame) -> DataFrame:
    """Add ``NAME_anom``, the difference between each variable and its ``NAME_normal`` column."""
    return weather.selectExpr(
        "*", *(f"{v} - {v}_normal AS {v}_anom" for v in VARIABLES)
    )


def with_weather(
    points: DataFrame,
    key: Sequence[str],
    cube: Cube,
    grid: Grid,
    window: int | None = TRAILING_DAYS,
    anomalies: bool = True,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Add the weather of the nearest node (``node_id``) on the nearest stored day.

    The five variables and ``fwi`` come from that day, ``matched_date``. ``window`` adds trailing
    means over that many calendar days ending on it, plus their fire weather index. ``anomalies``
    adds the differences from the normal for the month of the point's own ``date``.

    Only distinct (grid position, date) pairs are joined to the cube, so the requests per node are
    bounded by the number of dates even when the points are skewed. Pass ``onto`` to enrich a wider
    DataFrame of the same points while keeping its extra columns out of the cube lookup.
    """
    indexed_points = grid.with_indices(points)
    full_cube = cube
    span = 1 if window is None else validate_window(window)
    requests = _build_weather_requests(indexed_points, grid, cube, span)
    lags = requests.selectExpr("*", f"explode(sequence(0, {span - 1})) AS lag")
    days = lags.selectExpr("node_id", "date", "date_sub(last, lag) AS day")
    if isinstance(cube, BucketedCube):
        cube = cube.at(days.select("node_id", "day"))
    elif fits_broadcast(
        days.select("node_id", "day"), num_points := points.count(), copies=span
    ):
        cube = _prefilter_cube(cube, points, days, anomalies)
    elif (not anomalies or cube.has_stored_normals) and should_prefilter(
        cube, grid, num_points * span
    ):
        cube = cube.around(days.selectExpr("node_id", "day AS date"))
    if anomalies and window is not None and cube is full_cube:
        series = NodeSeries(cube, grid)
        series_requests = requests.drop("first")
        weather = series.weather(
            series_requests, window, not cube.has_stored_normals
        ).drop("last")
    else:
        weather = _lookup_weather(requests, cube, window)
    if anomalies and ANOMALY_COLUMNS[0] not in weather.columns:
        weather = with_anomalies(weather, cube.normals()).select(
            *weather.columns, *ANOMALY_COLUMNS
        )
    target = indexed_points if onto is None else grid.with_indices(onto)
    derived_columns = {
        "matched_date": when(
            col("node_id").isNotNull(), cube.calendar.nearest_column("date")
        ),
        "fwi": fire_weather_index(),
    }
    if window is not None:
        derived_columns[f"fwi_{window}d"] = fire_weather_index(f"_{window}d")
    enriched = lookup(
        target, weather.drop("month"), _REQUEST_KEY, key, like=indexed_points
    )
    return enriched.withColumns(derived_columns).drop(*_GRID_INDEX_KEY)


def should_prefilter(cube: Cube, grid: Grid, node_days: int) -> bool:
    """Return whether ``node_days`` is small enough to justify filtering before the shuffle."""
    return node_days <= SIFTED_SHARE * min(
        grid.size * len(cube.calendar.days), 64 * BITMAP_WORDS
    )


def _build_weather_requests(
    indexed_points: DataFrame, grid: Grid, cube: Cube, span: int
) -> DataFrame:
    """Return each distinct request with its node and its window's ``first`` and ``last`` day."""
    nodes = grid.indexed_nodes.select("node_id", *_GRID_INDEX_KEY)
    return (
        indexed_points.select(*_REQUEST_KEY)
        .filter("date IS NOT NULL")
        .distinct()
        .join(
            nodes.hint("broadcast" if fits_broadcast(nodes, grid.size) else "merge"),
            _GRID_INDEX_KEY,
        )
        .withColumn("last", cube.calendar.nearest_column("date"))
        .selectExpr(
            "node_id", *_REQUEST_KEY, f"date_sub(last, {span - 1}) AS first", "last"
        )
    )


def _prefilter_cube(
    cube: Cube, points: DataFrame, days: DataFrame, anomalies: bool
) -> Cube:
    """Filter the cube at scan time to the readings that a small set of points may need."""
    if not anomalies or cube.has_stored_normals:
        return cube.matching(days.selectExpr("node_id", "day AS date"))
    # A normal needs its node's month across all years, so filtering only helps for sparse points.
    required_bytes = READINGS_PER_NORMAL * estimate_table_bytes(
        points.select(*DATE_LOCATION_COLUMNS)
    )
    if required_bytes < estimate_table_bytes(cube.readings):
        months = "explode(array(month(date), month(day))) AS month"
        return cube.matching(days.selectExpr("node_id", months).distinct())
    return cube


def _lookup_weather(requests: DataFrame, cube: Cube, window: int | None) -> DataFrame:
    """Return each request with its node, calendar ``month``, daily values and trailing means.

    Each request is replicated to the periods its window overlaps and partially aggregated there,
    which avoids reshuffling the cube or shuffling daily rows. The partial aggregates are merged
    with the partitioning that the later join to the normals needs.
    """
    if window is not None:
        return _merge_partial_aggregates(
            _compute_partial_aggregates(requests, cube), window
        )
    values = (f"double({v}) AS {v}" for v in VARIABLES)
    return _join_window_readings(requests, cube).selectExpr(
        *_NODE_REQUEST_KEY, _MONTH_SQL, *values
    )


def _join_window_readings(requests: DataFrame, cube: Cube) -> DataFrame:
    """Left join each request to the readings in its window; periods with none yield nulls."""
    periods = (
        f"explode(sequence({period_sql('first')}, {period_sql('last')})) AS {PERIOD}"
    )
    period_requests = requests.selectExpr("*", periods)
    readings = cube.periods.selectExpr(
        "node_id AS node", f"{PERIOD} part", "date day", *VARIABLES
    )
    join_condition = expr(
        f"node_id = node AND {PERIOD} = part AND day BETWEEN first AND last"
    )
    return period_requests.join(readings, join_condition, "left")


def _compute_partial_aggregates(requests: DataFrame, cube: Cube) -> DataFrame:
    """Compute the window's last-day values, sums and counts per request and period."""
    aggregates = (
        *(f"max(IF(day = last, {v}, NULL)) AS {v}" for v in VARIABLES),
        *(f"sum({v}) AS {v}_sum" for v in VARIABLES),
        *(f"count({v}) AS {v}_days" for v in VARIABLES),
    )
    grouped = _join_window_readings(requests, cube).groupBy(*_NODE_REQUEST_KEY, PERIOD)
    return grouped.agg(*map(expr, aggregates)).selectExpr("*", _MONTH_SQL)


def _merge_partial_aggregates(partials: DataFrame, window: int) -> DataFrame:
    """Compute daily values and trailing means per request, partitioned by node and ``month``."""
    aggregates = (
        *(f"double(max({v})) AS {v}" for v in VARIABLES),
        *(
            f"try_divide(sum({v}_sum), sum({v}_days)) AS {v}_{window}d"
            for v in VARIABLES
        ),
    )
    repartitioned = partials.repartition("node_id", "month")
    return repartitioned.groupBy(*_NODE_REQUEST_KEY, "month").agg(
        *map(expr, aggregates)
    )
