"""Helpers for building exact SQL literals and controlling expression evaluation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def double_literal(value: float | None) -> str:
    """Return an exact SQL double literal; a bare ``2.5`` would be parsed as a decimal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def text_literal(text: str) -> str:
    """Return a quoted and escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def array_literal(values: Iterable, element_type: str) -> str:
    """Return SQL for a non-empty array, encoded as one string that Catalyst constant-folds."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"


def matches_any_key(columns: Sequence[str], keys: Iterable[Sequence]) -> Column:
    """Check whether ``columns`` match any of ``keys``, each a full key or a key prefix."""
    literals_by_length: dict[int, set[str]] = {}
    for key in keys:
        literals_by_length.setdefault(len(key), set()).add(
            text_literal("/".join(map(str, key)))
        )
    conditions = (
        f"concat_ws('/', {', '.join(columns[:length])}) IN ({', '.join(sorted(literals))})"
        for length, literals in literals_by_length.items()
    )
    return expr(" OR ".join(conditions) or "false")


def evaluate_once(column: Column) -> Column:
    """Evaluate an expensive column once per row, even if later filters and projections reuse it.

    Catalyst inlines a regular column's expression into pushed-down filters, but it never inlines
    a generator.
    """
    return explode(array(column))
