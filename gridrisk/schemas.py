"""Declared schemas for the source tables and the main output tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gridrisk.domain import (
    MUNICIPALITY_ATTRIBUTES,
    FIRE_FIELDS,
    VARIABLE_METADATA,
    WEATHER_FEATURES,
)

INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType, names: Iterable[str]) -> dict[str, DataType]:
    """Map each of the given column names to its data type in ``schema``."""
    return {name: schema[name].dataType for name in names}


CLIMATE_READINGS_SCHEMA = make_schema(
    reading_id=LONG,
    node_id=LONG,
    date=DATE,
    **dict.fromkeys(VARIABLE_METADATA, FLOAT),
    received_at=TIMESTAMP,
)
FIRE_EVENTS_SCHEMA = make_schema(
    event_id=LONG,
    date=DATE,
    lat=DOUBLE,
    lon=DOUBLE,
    burned_area_ha=DOUBLE,
    duration_days=INT,
    ignition_cause=STRING,
    reported_at=TIMESTAMP,
)
SOCIOECONOMIC_SCHEMA = make_schema(
    row_id=LONG,
    municipality_id=STRING,
    population=LONG,
    gdp_per_capita=LONG,
    infrastructure_density=DOUBLE,
)
RASTER_HEADER_SCHEMA = make_schema(
    west=DOUBLE,
    north=DOUBLE,
    res_x=DOUBLE,
    res_y=DOUBLE,
    epsg=INT,
    dtype=STRING,
    classes=STRING,
)
LINEAR_MODEL_SCHEMA = make_schema(
    term=STRING, center=DOUBLE, spread=DOUBLE, weight=DOUBLE
)
TREE_MODEL_SCHEMA = make_schema(
    tree_id=LONG,
    features=ArrayType(STRING),
    thresholds=ArrayType(DOUBLE),
    leaves=ArrayType(DOUBLE),
    covers=ArrayType(LONG),
)

SOURCE_SCHEMAS = {
    "climate_readings": CLIMATE_READINGS_SCHEMA,
    "grid_nodes": make_schema(node_id=LONG, lat=FLOAT, lon=FLOAT),
    "fire_events": FIRE_EVENTS_SCHEMA,
    "no_fire_points": make_schema(point_id=LONG, date=DATE, lat=DOUBLE, lon=DOUBLE),
    "land_use_pixels": make_schema(row_idx=LONG, col_idx=LONG, code=INT),
    "raster_headers": StructType([*make_schema(raster=STRING), *RASTER_HEADER_SCHEMA]),
    "land_survey_sites": make_schema(
        site_id=LONG, row_idx=LONG, col_idx=LONG, code=INT
    ),
    "municipalities": make_schema(
        feature_id=LONG, municipality_id=STRING, geometry=STRING
    ),
    "socioeconomic": SOCIOECONOMIC_SCHEMA,
    "csv_lines": make_schema(
        line_id=LONG, dataset=STRING, file_name=STRING, line=STRING
    ),
    "risk_model": LINEAR_MODEL_SCHEMA,
    "area_model": TREE_MODEL_SCHEMA,
}

# Tables of raw delivered files, one file per row.
DELIVERY_SCHEMAS = dict.fromkeys(
    ("netcdf_files", "geotiff_files"),
    make_schema(file_id=LONG, file_name=STRING, content=BinaryType()),
)

# Columns that the jobs assume are never null.
NON_NULLABLE_COLUMNS = {
    "climate_readings": ("reading_id", "node_id", "date", "received_at"),
    "grid_nodes": ("node_id", "lat", "lon"),
    "fire_events": ("event_id", "reported_at"),
    "land_use_pixels": ("row_idx", "col_idx", "code"),
    "raster_headers": ("raster", "west", "north", "res_x", "res_y", "dtype"),
    "municipalities": ("feature_id", "municipality_id"),
    "socioeconomic": ("row_id",),
}

FIRE_RECORD_SCHEMA = make_schema(**get_column_types(FIRE_EVENTS_SCHEMA, FIRE_FIELDS))
STATISTICS_RECORD_SCHEMA = make_schema(
    **get_column_types(
        SOCIOECONOMIC_SCHEMA, ("municipality_id", *MUNICIPALITY_ATTRIBUTES)
    )
)
FIRE_ARCHIVE_SCHEMA = make_schema(
    event_id=LONG, position=LONG, **get_column_types(FIRE_EVENTS_SCHEMA, FIRE_FIELDS)
)

_VARIABLE_FIELDS = [
    StructField(name, FLOAT, True, metadata)
    for name, metadata in VARIABLE_METADATA.items()
]
_VERSION_FIELDS = make_schema(versions=INT, merged_in=INT)
CUBE_SCHEMA = StructType(
    [
        *make_schema(node_id=LONG, date=DATE, reading_id=LONG),
        *_VARIABLE_FIELDS,
        *_VERSION_FIELDS,
    ]
)
NORMAL_CHANGES_SCHEMA = make_schema(
    delivery=STRING,
    node_id=LONG,
    month=INT,
    **dict.fromkeys(("inserted", "replaced", "days"), LONG),
    **dict.fromkeys(VARIABLE_METADATA, DOUBLE),
)

_FEATURE_TYPES = {
    **dict.fromkeys(WEATHER_FEATURES, DOUBLE),
    "land_use": STRING,
    "municipality_id": STRING,
    **get_column_types(SOCIOECONOMIC_SCHEMA, MUNICIPALITY_ATTRIBUTES),
}
FEATURE_TABLE_SCHEMA = make_schema(
    sample_id=LONG,
    **get_column_types(FIRE_EVENTS_SCHEMA, FIRE_FIELDS),
    target=INT,
    **_FEATURE_TYPES,
)
FIRE_FEATURES_SCHEMA = make_schema(
    event_id=LONG, **get_column_types(FIRE_EVENTS_SCHEMA, FIRE_FIELDS), **_FEATURE_TYPES
)
