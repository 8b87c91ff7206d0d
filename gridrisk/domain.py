"""Column groups and constants for the wildfire data model."""

import datetime as dt

# Units and long name for each variable in the daily weather cube.
VARIABLE_METADATA = {
    "temperature": {"units": "°C", "long_name": "Near-surface air temperature"},
    "humidity": {"units": "%", "long_name": "Relative humidity"},
    "wind_speed": {"units": "m s-1", "long_name": "Near-surface wind speed"},
    "precipitation": {"units": "mm day-1", "long_name": "Daily precipitation"},
    "ndvi": {"units": "1", "long_name": "Normalized Difference Vegetation Index"},
}
VARIABLES = tuple(VARIABLE_METADATA)
FIRE_WEATHER_VARIABLES = ("temperature", "humidity", "wind_speed", "precipitation")

# Expected date range of the weather cube.
START_DATE = dt.date(2014, 1, 1)
END_DATE = dt.date(2023, 12, 31)

# Calendar months of the fire season and of its peak.
FIRE_SEASON_MONTHS = (4, 5, 6, 7, 8, 9, 10)
SUMMER_MONTHS = (6, 7, 8)

# Land-use raster classes and the fallback label for unmapped codes.
LAND_USE_LABELS = {
    1: "urban",
    2: "forest",
    3: "shrubland",
    4: "agricultural",
    5: "water",
}
UNKNOWN_LAND_USE = "unknown"
NO_DATA_CODE = 0
WGS84 = 4326

# Valid ignition causes and the expected share of fires for each.
CAUSE_SHARES = {"lightning": 0.25, "human": 0.45, "arson": 0.20, "unknown": 0.10}

# Climate scenario offsets: temperature in degrees and humidity in percentage points.
TEMP_OFFSETS = (0, 1, 2, 3, 4)
HUMIDITY_OFFSETS = (-30, -25, -20, -15, -10, -5, 0)

DATE_LOCATION_COLUMNS = ("date", "lat", "lon")
FIRE_FIELDS = (
    *DATE_LOCATION_COLUMNS,
    "burned_area_ha",
    "duration_days",
    "ignition_cause",
)
MUNICIPALITY_ATTRIBUTES = ("population", "gdp_per_capita", "infrastructure_density")
SAMPLE_KEY = ("target", "sample_id")

TRAILING_DAYS = 7
TRAILING_MEAN_COLUMNS = tuple(f"{name}_{TRAILING_DAYS}d" for name in VARIABLES)
ANOMALY_COLUMNS = tuple(f"{name}_anom" for name in VARIABLES)
WEATHER_FEATURES = (
    *VARIABLES,
    *TRAILING_MEAN_COLUMNS,
    "fwi",
    f"fwi_{TRAILING_DAYS}d",
    *ANOMALY_COLUMNS,
)
LOCATION_FEATURES = ("land_use", "municipality_id", *MUNICIPALITY_ATTRIBUTES)
NUMERIC_PREDICTORS = (*WEATHER_FEATURES, *MUNICIPALITY_ATTRIBUTES)

# Numeric features used by both models; land use is their only categorical feature.
MODEL_INPUTS = (
    "temperature",
    "humidity",
    "temperature_anom",
    "wind_speed_anom",
    "precipitation_anom",
    *MUNICIPALITY_ATTRIBUTES,
)

# Earlier years form the training set and later years form the test set.
VALIDATION_YEAR = 2021
DEFAULT_SEED = 42
