"""Numeric column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from gridrisk.functions.sql import array_literal, double_literal

# Epsilon added to the min-max range so that a constant series scales to 0.
RANGE_PADDING = 1e-9


def clip(value: str, low: float | None = None, high: float | None = None) -> Column:
    """Clip a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    clipped = value
    if low is not None:
        clipped = f"greatest({clipped}, {low})"
    if high is not None:
        clipped = f"least({clipped}, {high})"
    return expr(f"CASE WHEN ({value}) IS NOT NULL THEN {clipped} END")


def scaled(value: str, low: str, high: str, padding: float = RANGE_PADDING) -> Column:
    """Min-max scale a value from ``[low, high]`` to [0, 1]; null if the padded range is zero."""
    span = f"double({high}) - double({low}) + {double_literal(padding)}"
    return expr(f"try_divide(double({value}) - double({low}), {span})")


def sigmoid(logit: str) -> Column:
    return expr(f"1 / (1 + exp(-({logit})))")


def bucketize(value: str, boundaries: Sequence[float], then: str = "i") -> Column:
    """Find a value's bucket index by binary search over the ascending ``boundaries``.

    The index is the number of boundaries at or below the value. ``then`` is a SQL expression that
    maps this index, available as ``i``, to the result. Null input returns null.
    """
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))] or [1]
    if not len(boundaries):
        boundaries_sql = "array(double(NULL))"
    elif all(isinstance(boundary, int) for boundary in boundaries):
        boundaries_sql = array_literal(boundaries, "BIGINT")
    else:
        boundaries_sql = array_literal(map(float, boundaries), "DOUBLE")
    return expr(f"""CASE WHEN ({value}) IS NOT NULL THEN aggregate(
                {array_literal(steps, "INT")},
                0,
                (i, step) -> IF(get({boundaries_sql}, i + step - 1) <= {value}, i + step, i),
                i -> {then}
            ) END""")
