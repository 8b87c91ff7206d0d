"""Data quality checks and column profiling. Each dataset is checked in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline
from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from gridrisk.domain import (
    MUNICIPALITY_ATTRIBUTES,
    CAUSE_SHARES,
    FIRE_FIELDS,
    START_DATE,
    END_DATE,
    NO_DATA_CODE,
    VARIABLES,
    WGS84,
)
from gridrisk.functions.sql import double_literal
from gridrisk.operators.cube import current_readings_by_period
from gridrisk.operators.raster import RasterHeader

# SQL predicates matching physically implausible values of each weather variable.
OUT_OF_RANGE = {
    "temperature": "temperature <= -30 OR temperature >= 60",
    "humidity": "humidity < 0 OR humidity > 100",
    "wind_speed": "wind_speed < 0",
    "precipitation": "precipitation < 0",
    "ndvi": "ndvi < -1 OR ndvi > 1",
}

# Tolerance, in degrees, when comparing the bounds of the land-use raster and the weather grid.
BOUNDS_TOLERANCE = 0.5


@dataclass(frozen=True)
class QualityCheck:
    """A named rule: a row-level violation predicate (``offence``) or an assertion (``verdict``).

    Both are SQL, and the assertion applies to the whole dataset. A check fails without being run
    if any of its required columns (``needs``) is missing.
    """

    name: str
    offence: str | None = None
    verdict: str | bool | None = None
    needs: Sequence[str] = ()


@dataclass(frozen=True)
class Box:
    """Bounding box of the weather grid; the bounds are None if unknown."""

    south: float | None = None
    north: float | None = None
    west: float | None = None
    east: float | None = None

    @classmethod
    def around(cls, nodes: DataFrame) -> "Box":
        if not _has_columns_of_type(nodes, ("lat", "lon"), NumericType):
            return cls()
        return cls(
            *nodes.selectExpr("min(lat)", "max(lat)", "min(lon)", "max(lon)").first()
        )


def any_null_sql(columns: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def run_checks(rows: DataFrame, checks: Sequence[QualityCheck]) -> DataFrame:
    """Return one ``(check_name, passed, violations)`` row per check.

    ``violations`` is null for dataset-level checks.
    """
    result_exprs = []
    for check in checks:
        passed, violations = check.verdict, "bigint(NULL)"
        if not _has_columns_of_type(rows, check.needs):
            passed = False
        elif check.offence:
            violations = f"count_if({check.offence})"
            passed = f"{violations} = 0"
        result_exprs.append(
            f"struct('{check.name}' AS check_name, coalesce({passed}, false) AS passed,"
            f" {violations} AS violations)"
        )
    return rows.agg(expr(f"array({', '.join(result_exprs)}) AS results")).select(
        inline("results")
    )


def check_climate(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Validate the schema, date range, completeness and value ranges of the current readings."""
    dimensions = ("node_id", "date")
    checks = [
        QualityCheck(
            "dimensions",
            verdict=_has_columns_of_type(readings, dimensions)
            and _has_columns_of_type(nodes, ("lat", "lon")),
        ),
        QualityCheck("variables", verdict=_has_columns_of_type(readings, VARIABLES)),
        QualityCheck(
            "float32", verdict=_has_columns_of_type(readings, VARIABLES, FloatType)
        ),
        QualityCheck(
            "time_range",
            verdict=f"min(date) = DATE '{START_DATE}' AND max(date) = DATE '{END_DATE}'",
            needs=["date"],
        ),
        QualityCheck("no_missing", any_null_sql(VARIABLES), needs=VARIABLES),
        *(
            QualityCheck(name, predicate, needs=[name])
            for name, predicate in OUT_OF_RANGE.items()
        ),
    ]
    df = _coerce_types(readings, {"date": "DATE", **dict.fromkeys(VARIABLES, "DOUBLE")})
    if _has_columns_of_type(df, (*dimensions, "reading_id")):
        df = current_readings_by_period(
            df, [name for name in VARIABLES if name in df.columns]
        )
    return run_checks(df, checks)


def build_fire_value_checks(bounds: Box) -> list[QualityCheck]:
    """Build the row-level value checks for fire reports."""

    def out_of_range_sql(name: str, low: float | None, high: float | None) -> str:
        return f"({name} BETWEEN {double_literal(low)} AND {double_literal(high)}) IS NOT TRUE"

    valid_causes = ", ".join(f"'{cause}'" for cause in CAUSE_SHARES)
    return [
        QualityCheck("no_missing", any_null_sql(FIRE_FIELDS), needs=FIRE_FIELDS),
        QualityCheck("burned_area", "burned_area_ha <= 0", needs=["burned_area_ha"]),
        QualityCheck("duration", "duration_days < 1", needs=["duration_days"]),
        QualityCheck(
            "causes",
            f"(ignition_cause IN ({valid_causes})) IS NOT TRUE",
            needs=["ignition_cause"],
        ),
        QualityCheck(
            "lat", out_of_range_sql("lat", bounds.south, bounds.north), needs=["lat"]
        ),
        QualityCheck(
            "lon", out_of_range_sql("lon", bounds.west, bounds.east), needs=["lon"]
        ),
    ]


def check_fires(fires: DataFrame, bounds: Box) -> DataFrame:
    """Validate the schema, completeness, values and coordinates of the fire reports."""
    numeric_cols = ("lat", "lon", "burned_area_ha", "duration_days")
    datetime_types = DateType | TimestampType | TimestampNTZType
    checks = [
        QualityCheck("row_count", verdict="count(*) > 0"),
        QualityCheck("columns", verdict=_has_columns_of_type(fires, FIRE_FIELDS)),
        QualityCheck(
            "date_type", verdict=_has_columns_of_type(fires, ["date"], datetime_types)
        ),
        QualityCheck(
            "numeric_types",
            verdict=_has_columns_of_type(fires, numeric_cols, NumericType),
        ),
        *build_fire_value_checks(bounds),
    ]
    df = _coerce_types(
        fires, {**dict.fromkeys(numeric_cols, "DOUBLE"), "ignition_cause": "STRING"}
    )
    return run_checks(df, checks)


def check_land_use(pixels: DataFrame, header: RasterHeader, bounds: Box) -> DataFrame:
    """Validate the data type, completeness, CRS and extent of the land-use raster."""
    west = double_literal(header.west)
    north = double_literal(header.north)
    east = f"{west} + (max(col_idx) + 1) * {double_literal(header.res_x)}"
    south = f"{north} - (max(row_idx) + 1) * {double_literal(header.res_y)}"
    bound_pairs = (
        (west, bounds.west),
        (east, bounds.east),
        (south, bounds.south),
        (north, bounds.north),
    )
    within_tolerance = (
        f"abs({actual} - {double_literal(expected)}) < {BOUNDS_TOLERANCE}D"
        for actual, expected in bound_pairs
    )
    checks = [
        QualityCheck("dtype", verdict=header.dtype == "uint8"),
        QualityCheck("no_missing", f"code = {NO_DATA_CODE}", needs=["code"]),
        QualityCheck("crs", verdict=header.epsg == WGS84),
        QualityCheck(
            "bounds",
            verdict=" AND ".join(within_tolerance),
            needs=["row_idx", "col_idx"],
        ),
    ]
    return run_checks(pixels, checks)


def check_statistics(statistics: DataFrame) -> DataFrame:
    """Validate that the municipal statistics are complete, with positive values and unique IDs."""
    columns = ("municipality_id", *MUNICIPALITY_ATTRIBUTES)
    unique_ids_sql = "count(DISTINCT municipality_id) = count(*)"
    checks = [
        QualityCheck("row_count", verdict="count(*) > 0"),
        QualityCheck("columns", verdict=_has_columns_of_type(statistics, columns)),
        QualityCheck("no_missing", any_null_sql(columns), needs=columns),
        *(
            QualityCheck(name, f"{name} <= 0", needs=[name])
            for name in MUNICIPALITY_ATTRIBUTES
        ),
        QualityCheck("unique_ids", verdict=unique_ids_sql, needs=["municipality_id"]),
    ]
    return run_checks(
        _coerce_types(statistics, dict.fromkeys(MUNICIPALITY_ATTRIBUTES, "DOUBLE")),
        checks,
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``(item, n, missing, low, high)`` row per column, with dates as epoch days."""
    dtypes = dict(rows.dtypes)
    profile_exprs = []
    for name in columns:
        numeric_expr = {"date": f"unix_date({name})", "string": "NULL"}.get(
            dtypes[name], name
        )
        profile_exprs.append(
            f"struct('{name}' AS item, count({name}) AS n, count(*) - count({name}) AS missing,"
            f" min(double({numeric_expr})) AS low, max(double({numeric_expr})) AS high)"
        )
    return rows.selectExpr(f"array({', '.join(profile_exprs)}) AS items").select(
        inline("items")
    )


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return the count ``n`` of each non-null value in a column."""
    return (
        rows.filter(f"{column} IS NOT NULL").groupBy(column).agg(count("*").alias("n"))
    )


def _has_columns_of_type(
    rows: DataFrame, columns: Sequence[str], kind=DataType
) -> bool:
    column_types = {field.name: field.dataType for field in rows.schema}
    return all(isinstance(column_types.get(name), kind) for name in columns)


def _coerce_types(rows: DataFrame, target_types: dict[str, str]) -> DataFrame:
    """Apply best-effort casts so that values in wrongly typed columns can still be checked."""
    casts = {}
    for name in target_types.keys() & set(rows.columns):
        castable_type = NumericType if target_types[name] == "DOUBLE" else DateType
        source = (
            name
            if _has_columns_of_type(rows, [name], castable_type)
            else f"string({name})"
        )
        casts[name] = expr(f"try_cast({source} AS {target_types[name]})")
    return rows.withColumns(casts)
