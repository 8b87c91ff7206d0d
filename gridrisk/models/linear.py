"""Linear and logistic models: fitted with MLlib, stored as a table of terms, scored in SQL."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from statistics import fmean

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr

from gridrisk.domain import MODEL_INPUTS
from gridrisk.functions.sql import double_literal, text_literal
from gridrisk.models.encoding import INTERCEPT, Encoder, ScaledTerm, term_value_sql
from gridrisk.models.training_rows import training_vectors
from gridrisk.operators.joins import with_global_aggregates
from gridrisk.schemas import LINEAR_MODEL_SCHEMA
from gridrisk.session import run_concurrently, create_local_df

MAX_STEPS = 1000

# A solver has converged only if its last iteration changed the mean loss by no more than this.
LOSS_TOLERANCE = 1e-6


class ConvergenceError(RuntimeError):
    """The solver stopped early or hit its iteration limit before converging."""


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of standardised terms, including their scaling parameters and categories."""

    weights: dict[ScaledTerm, float]

    @classmethod
    def from_frame(cls, terms_df: DataFrame) -> "LinearModel":
        """Load a saved model: one row ``(term, center, spread, weight)`` per term."""
        rows = sorted(terms_df.select(*LINEAR_MODEL_SCHEMA.names).collect())
        return cls(
            {
                ScaledTerm(term, center, scale): weight
                for term, center, scale, weight in rows
            }
        )

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(*astuple(scaled), weight) for scaled, weight in self.weights.items()]
        return create_local_df(spark, rows, LINEAR_MODEL_SCHEMA)

    def slope(self, term: str) -> float:
        """Return a term's coefficient in its original, unscaled units."""
        return sum(
            w / scaled.spread
            for scaled, w in self.weights.items()
            if scaled.term == term
        )

    def value(self) -> Column:
        """Return the linear predictor for a feature row, or null if a model input is missing."""
        sorted_terms = sorted(self.weights, key=lambda scaled: scaled.term)
        sum_sql = " + ".join(
            f"{double_literal(self.weights[t])} * {t.sql}" for t in sorted_terms
        )
        not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in MODEL_INPUTS)
        return expr(f"IF({not_null_sql}, {sum_sql or '0D'}, NULL)")

    def probability(self) -> Column:
        """Return the sigmoid of the linear predictor."""
        return 1 / (1 + exp(-self.value()))

    def contributions(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``(*key, term, value, contribution)``, relative to the mean linear predictor.

        These are the exact Shapley values of a linear model with ``rows`` as the background data.
        """
        terms = sorted(
            scaled.term for scaled in self.weights if scaled.term != INTERCEPT
        )
        means = (
            f"avg({term_value_sql(term)}) AS mean_{i}" for i, term in enumerate(terms)
        )
        term_structs = (
            f"""struct({text_literal(term)} AS term, {term_value_sql(term)} AS value,
                       {double_literal(self.slope(term))} * ({term_value_sql(term)} - mean_{i})
                           AS contribution)""" for i, term in enumerate(terms)
        )
        return with_global_aggregates(rows, *means).selectExpr(
            *key, f"inline(array({', '.join(term_structs)}))"
        )


def fit_logistic(
    rows: DataFrame,
    key: Sequence[str],
    encoder: Encoder,
    c_values: Sequence[float],
    num_tasks: int | None = None,
) -> list[LinearModel]:
    """Fit an L2-regularised logistic regression of ``target`` for each ``c`` in ``c_values``.

    The loss is ``c`` times the summed log loss plus half the squared coefficients; the intercept
    is not penalised. ``encoder`` must have been fitted to ``rows``. The fits run concurrently, and
    one that does not converge raises ``ConvergenceError``.
    """
    vectors = training_vectors(
        rows, key, "target", encoder.inputs, encoder.rows, num_tasks
    )

    def fit(c: float) -> LinearModel:
        reg_param = 1 / (c * encoder.rows)
        model = LogisticRegression(
            regParam=reg_param,
            standardization=False,
            family="binomial",
            maxIter=MAX_STEPS,
            tol=1e-7,
        ).fit(vectors)
        losses = model.summary.objectiveHistory[-2:]
        if not abs(losses[0] - losses[-1]) <= LOSS_TOLERANCE:
            raise ConvergenceError(f"with c = {c:g}, the last losses were {losses}")
        return _center_land_use_coefficients(
            encoder, model.coefficients.toArray().tolist(), model.intercept
        )

    return run_concurrently(rows.sparkSession, *(partial(fit, c) for c in c_values))


def fit_least_squares(
    rows: DataFrame,
    key: Sequence[str],
    label: str,
    encoder: Encoder,
    num_tasks: int | None = None,
) -> LinearModel:
    """Fit an ordinary least-squares model of ``label`` in a single pass over ``rows``."""
    # The one-hot land-use inputs are collinear with the intercept, so the last one is dropped.
    vectors = training_vectors(
        rows, key, label, encoder.inputs[:-1], encoder.rows, num_tasks
    )
    model = LinearRegression(solver="normal", maxIter=1000, tol=1e-12).fit(vectors)
    return _center_land_use_coefficients(
        encoder, [*model.coefficients.toArray().tolist(), 0.0], model.intercept
    )


def _center_land_use_coefficients(
    encoder: Encoder, coefficients: list[float], intercept: float
) -> LinearModel:
    """Subtract the mean from the land-use coefficients and add it to the intercept.

    Every training row has exactly one land use, so this changes no fitted value. It gives the
    minimum-norm coefficients for that fit, to which an iterative solver converges only slowly.
    """
    weights = dict(zip(encoder.inputs, coefficients, strict=True))
    mean_weight = fmean(weights[label] for label in encoder.labels)
    weights.update({label: weights[label] - mean_weight for label in encoder.labels})
    return LinearModel({ScaledTerm(INTERCEPT): intercept + mean_weight, **weights})
