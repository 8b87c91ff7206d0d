"""Model-agnostic Shapley values by permutation sampling: explode, score, aggregate.

The value of a feature subset is the model's mean score over all rows, with those features set to
the explained row's values. A walk starts from one background row and substitutes the explained
row's values in permutation order; each feature's marginal contribution is the change in score.

All rows share the same walks, so no self-join is needed. The explained rows are also the background
data, so every true Shapley value averages zero over them. Subtracting each feature's observed mean
therefore removes all background sampling error for an additive model, and makes a row's values sum
exactly to its score minus the base value. Only feature interactions are left as sampling error.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit, xxhash64

from gridrisk.domain import DEFAULT_SEED
from gridrisk.functions.sql import text_literal
from gridrisk.operators.joins import with_global_aggregates
from gridrisk.schemas import INT, LONG, make_schema
from gridrisk.session import get_shuffle_partitions, create_local_df
from gridrisk.workspace import materialized

log = logging.getLogger(__name__)

# Sizes of the background sample and of the pilot subset that estimates how many walks are needed.
BACKGROUND_ROWS, PILOT_ROWS = 4096, 64
PILOT_PERMUTATIONS = 32

SCORES_PER_TASK = 500_000

# Adds the model's ``prob`` column to a DataFrame of features.
Scorer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Walks:
    """Sampled walks, each defined by a background start row and a feature permutation."""

    features: Sequence[str]
    starts: list[Row]
    orders: np.ndarray

    @classmethod
    def draw(
        cls, features: Sequence[str], background: list[Row], min_walks: int, seed: int
    ) -> "Walks":
        """Sample balanced permutations, with start rows at even quantiles of background scores.

        Each random permutation is expanded to all its rotations and their reverses, so every
        feature appears in every position equally often.
        """
        rng = np.random.default_rng(seed)
        num_features = len(features)
        permutations = [
            rng.permutation(num_features)
            for _ in range(math.ceil(min_walks / (2 * num_features)))
        ]
        rotations = [
            np.roll(order, shift)
            for order in permutations
            for shift in range(num_features)
        ]
        orders = [
            order[::direction]
            for order in rng.permutation(rotations)
            for direction in (1, -1)
        ]
        ranked = sorted(background, key=lambda row: row.prob)
        positions = (np.arange(len(orders)) + 0.5) / len(orders) * len(ranked)
        return cls(
            features,
            [ranked[int(position)] for position in positions],
            np.array(orders),
        )

    def scored_steps(self, df: DataFrame, scorer: Scorer) -> DataFrame:
        """Return each row as ``explained``, with the ``prob`` at every intermediate walk ``step``.

        In a step, ``taken`` indexes the feature just substituted and ``next`` the following one.
        """
        steps = [
            (
                walk,
                n,
                order[n - 1],
                order[n],
                sum(1 << i for i in order[:n]),
                start.asDict(),
            )
            for walk, (start, order) in enumerate(
                zip(self.starts, self.orders.tolist())
            )
            for n in range(1, len(order))
        ]
        int_fields = dict.fromkeys(("walk", "number", "taken", "next"), INT)
        schema = make_schema(
            **int_fields, known=LONG, start=df.select(*self.features).schema
        )
        steps_df = create_local_df(df.sparkSession, steps, schema)
        feature_exprs = (
            f"IF(getbit(step.known, {i}) = 1, {name}, step.start.{name}) AS {name}"
            for i, name in enumerate(self.features)
        )
        perturbed_df = (
            with_global_aggregates(
                df, "sort_array(collect_list(struct(*))) AS steps", of=steps_df
            )
            .selectExpr(*df.columns, "explode(steps) AS step")
            .selectExpr(
                f"struct({', '.join(df.columns)}) AS explained", "step", *feature_exprs
            )
        )
        return scorer(perturbed_df).select("explained", "step", "prob")

    def with_gains(self, df: DataFrame, scorer: Scorer) -> DataFrame:
        """Add ``gains``: per feature, summed step scores just after substitution minus before."""
        gain_exprs = (
            f"sum(prob * (int(step.taken = {i}) - int(step.next = {i})))"
            for i in range(len(self.features))
        )
        gains = expr(f"array({', '.join(gain_exprs)}) AS gains")
        gains_df = self.scored_steps(df, scorer).groupBy("explained").agg(gains)
        return gains_df.select("explained.*", "gains")


def _estimate_permutation_variance(
    template_df: DataFrame, background: list[Row], walks: Walks, scorer: Scorer
) -> float:
    """Estimate the variance of one walk's marginal contribution, after centring across rows."""
    pilot_rows = [(*row, index) for index, row in enumerate(background[:PILOT_ROWS])]
    pilot_df = create_local_df(
        template_df.sparkSession,
        pilot_rows,
        template_df.withColumn("nth", lit(0)).schema,
    )
    steps_df = walks.scored_steps(pilot_df, scorer)
    steps_table = steps_df.select(
        "explained.nth", "step.walk", "step.number", "prob"
    ).toArrow()
    *indices, scores = (column.to_numpy() for column in steps_table.columns)
    walk_scores = np.zeros(
        (len(pilot_rows), len(walks.orders), len(walks.features) + 1)
    )
    walk_scores[tuple(indices)], walk_scores[..., -1] = scores, [
        [row.prob] for row in background[:PILOT_ROWS]
    ]
    marginals = np.take_along_axis(
        np.diff(walk_scores), walks.orders.argsort()[None], axis=2
    )
    return float((marginals - marginals.mean(axis=0)).var(axis=1, ddof=1).mean())


def estimate_shapley_values(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    scorer: Scorer,
    tolerance: float = 0.007,
    seed: int = DEFAULT_SEED,
    with_gains: Callable[[Walks, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each row once per ``feature``, with its ``contribution``, ``base`` and ``prob``.

    ``key`` must be unique. ``base`` is the exact mean of ``prob``, and a row's contributions sum to
    ``prob - base``. A pilot run chooses enough walks to keep their root mean squared error near or
    below ``tolerance``. The result does not depend on how ``df`` is partitioned.

    A model only has to provide ``scorer``. One that can score whole walks faster may also pass its
    own ``with_gains``, which must be equivalent to ``Walks.with_gains``.
    """
    if not 2 <= len(features) < 64 or tolerance <= 0:
        raise ValueError("2 to 63 features and a positive tolerance are needed")
    df = materialized(scorer(df.select(*key, *features)))
    background = df.orderBy(xxhash64(lit(seed), *key), *key).take(BACKGROUND_ROWS)
    if not background:
        return df.selectExpr("*", "0D AS base", "'' AS feature", "0D AS contribution")
    variance = _estimate_permutation_variance(
        df,
        background,
        Walks.draw(features, background, PILOT_PERMUTATIONS, seed),
        scorer,
    )
    walks = Walks.draw(features, background, int(variance / tolerance**2) + 1, seed)
    log.info("explaining each row by %d walks", len(walks.orders))

    num_tasks = math.ceil(df.count() * walks.orders.size / SCORES_PER_TASK)
    partitioned_df = df.repartition(
        min(num_tasks, get_shuffle_partitions(df.sparkSession)), *key
    )
    marginal_cols = {
        f"credit_{i}": expr(
            f"gains[{i}] / {len(walks.orders)} + prob / {len(features)}"
        )
        for i in range(len(features))
    }
    gains_df = (
        with_gains(walks, partitioned_df)
        if with_gains
        else walks.with_gains(partitioned_df, scorer)
    )
    marginals_df = materialized(gains_df.withColumns(marginal_cols).drop("gains"))
    # Average as decimals so that the result does not depend on summation order.
    means = (
        f"double(avg(CAST({c} AS DECIMAL(22, 15)))) AS mean_{c}"
        for c in ("prob", *marginal_cols)
    )
    feature_structs = (
        f"struct({text_literal(feature)} AS feature, {column} - mean_{column} AS contribution)"
        for feature, column in zip(features, marginal_cols)
    )
    return with_global_aggregates(marginals_df, *means).selectExpr(
        *df.columns, "mean_prob AS base", f"inline(array({', '.join(feature_structs)}))"
    )
