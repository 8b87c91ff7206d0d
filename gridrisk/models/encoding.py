"""Model input preparation: completeness flags, feature scaling and one-hot encoding."""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from gridrisk.domain import MODEL_INPUTS, NUMERIC_PREDICTORS, VALIDATION_YEAR
from gridrisk.functions.dates import temporal_split
from gridrisk.functions.sql import double_literal, text_literal
from gridrisk.session import create_local_df

INTERCEPT = "intercept"
LAND_USE_PREFIX = "land_use_"
SCALE_DIGITS = 12


def with_split(
    features: DataFrame, validation_year: int = VALIDATION_YEAR
) -> DataFrame:
    """Add the temporal ``split`` and a ``complete`` flag for rows with no null predictors.

    The check includes predictors that no model uses, so all models are compared on the same rows.
    """
    not_null_checks = (
        f"{name} IS NOT NULL" for name in (*NUMERIC_PREDICTORS, "land_use")
    )
    return features.withColumn(
        "split", temporal_split("date", validation_year)
    ).selectExpr("*", f"{' AND '.join(not_null_checks)} AS complete")


def term_value_sql(term: str) -> str:
    """Build SQL for the unscaled value of a model term in a feature row."""
    if term == INTERCEPT:
        return "1D"
    if term.startswith(LAND_USE_PREFIX):
        return (
            f"double(land_use <=> {text_literal(term.removeprefix(LAND_USE_PREFIX))})"
        )
    if not term.isidentifier():
        raise ValueError(f"{term!r} is not a model term")
    return f"double({term})"


@dataclass(frozen=True)
class ScaledTerm:
    """A model term and its standardisation parameters, ``center`` and ``spread``."""

    term: str
    center: float = 0.0
    spread: float = 1.0

    @property
    def sql(self) -> str:
        center = double_literal(self.center)
        spread = double_literal(self.spread)
        return f"({term_value_sql(self.term)} - {center}) / {spread}"


@dataclass(frozen=True)
class Encoder:
    """Standardised numeric features, followed by a one-hot encoding of known land-use labels."""

    numeric: tuple[ScaledTerm, ...]
    labels: tuple[ScaledTerm, ...]
    rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str] = MODEL_INPUTS
    ) -> "Encoder":
        """Compute means, population standard deviations (1 if constant) and labels in one pass."""
        stat_exprs = (
            f"struct(coalesce(avg({c}), 0), IF(min({c}) < max({c}), stddev_pop({c}), 1))"
            for c in numeric_cols
        )
        n, labels, *col_stats = df.selectExpr(
            "count(*)", "collect_set(land_use)", *stat_exprs
        ).first()
        return cls(
            tuple(
                ScaledTerm(name, *_round_scaling_params(*stats))
                for name, stats in zip(numeric_cols, col_stats)
            ),
            tuple(ScaledTerm(LAND_USE_PREFIX + label) for label in sorted(labels)),
            n,
        )

    @property
    def inputs(self) -> tuple[ScaledTerm, ...]:
        return self.numeric + self.labels

    @property
    def terms(self) -> list[str]:
        return [item.term for item in self.inputs]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per input, in order, for saving alongside a model."""
        rows = [(position, *astuple(item)) for position, item in enumerate(self.inputs)]
        return create_local_df(
            spark, rows, "position INT, term STRING, center DOUBLE, spread DOUBLE"
        )


def _round_scaling_params(center: float, spread: float) -> tuple[float, float]:
    """Round off the trailing digits, which depend on floating-point summation order.

    An iterative solver would amplify that noise and make reruns non-deterministic.
    """
    decimals = SCALE_DIGITS - 1 - math.floor(math.log10(spread))
    return round(center, decimals), round(spread, decimals)


def encode_inputs_sql(inputs: Sequence[ScaledTerm]) -> str:
    """Build SQL for a row's feature array; an unknown land use is encoded as all zeros."""
    return f"array({', '.join(item.sql for item in inputs)})"
