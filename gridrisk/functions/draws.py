"""Deterministic random draws from a row id and seed, unaffected by partitioning or task retries."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, when, xxhash64


def uniform(id_col: str, seed: int, salt: str) -> Column:
    """Return a uniform random value in [0, 1). Different salts give independent draws."""
    row_hash = xxhash64(lit(salt), lit(seed).cast("long"), col(id_col).cast("long"))
    return shiftrightunsigned(row_hash, 11) / float(2**53)


def sample_categorical(draw: Column, weights: Mapping[str, float]) -> Column:
    """Map a uniform draw to a label, with probability proportional to the label's weight."""
    total = sum(weights.values())
    *upper_bounds, (last_label, _) = zip(weights, accumulate(weights.values()))
    cases = (when(draw < bound / total, label) for label, bound in upper_bounds)
    return coalesce(*cases, lit(last_label))
