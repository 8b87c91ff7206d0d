"""Fire-weather indices and seasonality."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gridrisk.functions.numeric import clip

# Day of year of the seasonal sine wave's upward zero crossing. Vegetation peaks before weather.
WEATHER_PHASE = 80
VEGETATION_PHASE = 60


def fire_weather_index(suffix: str = "") -> Column:
    """Compute the non-negative ``fwi`` column, which is high in hot, dry, windy, rainless weather.

    A suffix such as ``_7d`` applies to the four input columns and to the output (``fwi_7d``).
    """
    raw_index = (
        f"(double(temperature{suffix}) / 30)"
        f" * ((100 - double(humidity{suffix})) / 100)"
        f" * (1 + double(wind_speed{suffix}) / 20)"
        f" * exp(-double(precipitation{suffix}) / 10)"
    )
    return clip(raw_index, low=0).alias(f"fwi{suffix}")


def severity(temperature: str, humidity: str, wind_speed: str) -> Column:
    """Compute a fire-weather severity score in [0, 2] from inputs scaled to [0, 1]."""
    heat = f"({temperature})"
    dryness = f"(1 - {humidity})"
    return expr(f"{heat} * {heat} * {dryness} * {dryness} * (1 + {wind_speed})")


def seasonal_wave(date_col: str, variable: str) -> Column:
    """Return the annual sine wave that models a weather variable's expected seasonality."""
    phase = VEGETATION_PHASE if variable == "ndvi" else WEATHER_PHASE
    return expr(f"sin(2 * pi() * (dayofyear({date_col}) - {phase}) / 365)")
