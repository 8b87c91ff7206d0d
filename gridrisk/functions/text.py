"""Locale-independent formatting of labels, identifiers and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    format_number,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    when,
)

from gridrisk.domain import LAND_USE_LABELS, UNKNOWN_LAND_USE

# Climate scenario labels used in reports.
BASELINE_TEXT = "baseline (no climate offset)"
SCENARIO_FORMAT = "%+d °C  /  %+d %% humidity"

# A municipality id is this prefix followed by a number zero-padded to at least three digits.
ID_PREFIX = "MUN_"
ID_DIGITS = 3


def land_use_label(code_col: str) -> Column:
    """Map a raster code to its land-use label; ``unknown`` for null or unmapped codes."""
    cases = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in LAND_USE_LABELS.items()
    )
    return expr(f"CASE {code_col} {cases} ELSE '{UNKNOWN_LAND_USE}' END")


def normalize_municipality_id(id_col: str) -> Column:
    """Normalize an id's surrounding spaces, case and zero-padding; null if the id is invalid."""
    number = regexp_extract(id_col, rf"(?i)\A *{ID_PREFIX}0*([1-9][0-9]*|0) *\z", 1)
    width = greatest(length(number), lit(ID_DIGITS))
    return when(number != "", concat(lit(ID_PREFIX), lpad(number, width, lit("0"))))


def format_thousands(number: str, prefix: str = "") -> Column:
    """Format a number as an integer with thousands separators, e.g. ``12,345``."""
    return concat(lit(prefix), format_number(number, 0))


def format_decimal(number: str, decimals: int) -> Column:
    """Format a number rounded to ``decimals`` decimal places, e.g. ``1234.50``."""
    return expr(f"format_number({number}, '0.{'0' * decimals}')")


def format_scenario_label(temp_offset: str, humidity_offset: str) -> Column:
    is_baseline = expr(f"{temp_offset} = 0 AND {humidity_offset} = 0")
    offset_label = format_string(SCENARIO_FORMAT, temp_offset, humidity_offset)
    return when(is_baseline, BASELINE_TEXT).otherwise(offset_label)
