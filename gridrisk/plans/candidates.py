"""Jobs that save candidate classifiers as pipelines, score the grid and explain predictions."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gridrisk.domain import MODEL_INPUTS, SAMPLE_KEY, VALIDATION_YEAR
from gridrisk.models.leaf_masks import with_forest_gains
from gridrisk.models.pipelines import SavedClassifiers, with_probability
from gridrisk.models.shapley import Scorer, estimate_shapley_values
from gridrisk.models.splits import Splits
from gridrisk.operators.risk import PROBABILITY_AGGS
from gridrisk.plans.classifier import (
    TREES,
    fit_candidates,
    labelled_splits,
    measure_candidates,
)
from gridrisk.plans.evaluation import IMPORTANCE_RANK
from gridrisk.plans.risk import MAP_DATE
from gridrisk.session import run_concurrently
from gridrisk.sources.outputs import Table
from gridrisk.territory import Territory
from gridrisk.workspace import materialized, resolve_output_folder

CANDIDATES = "classifiers"
FOREST = "explained_forest"
EXPLAINED_FEATURES = (*MODEL_INPUTS, "land_use")


def save_candidates(
    splits: Splits, out_dir: str, trees: int = TREES
) -> SavedClassifiers:
    """Fit, evaluate and save all candidates, recording each ``val_auc`` and the ``best`` model."""
    candidates = fit_candidates(splits, trees)
    metrics = measure_candidates(candidates, splits, out_dir).collect()
    return SavedClassifiers(splits.spark, out_dir, CANDIDATES).save(
        candidates,
        val_auc={row.model: row.auc for row in metrics},
        best=next(row.model for row in metrics if row.best),
    )


def score_candidate_maps(
    territory: Territory, models: SavedClassifiers, date: dt.date
) -> DataFrame:
    """Score every node on ``date`` with each saved classifier. No training data is required."""
    columns = ["node_id", "lat", "lon", "date", "matched_date"]
    inputs = territory.map_inputs([date], territory.grid.nodes)
    inputs = materialized(inputs.select(*columns, *EXPLAINED_FEATURES))

    def score_with_model(name: str, auc: float | None) -> DataFrame:
        return with_probability(models.load(name), inputs).select(
            lit(name).alias("model"),
            *columns,
            "prob",
            lit(auc).cast("double").alias("val_auc"),
            lit(name == models.properties["best"]).alias("best"),
        )

    jobs = (
        partial(score_with_model, *item)
        for item in models.properties["val_auc"].items()
    )
    return reduce(DataFrame.union, run_concurrently(territory.spark, *jobs))


def selected_classifier_risk_map(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
    date: dt.date = MAP_DATE,
    validation_year: int = VALIDATION_YEAR,
    trees: int = TREES,
    tasks: int | None = None,
) -> DataFrame:
    """Save the three candidate classifiers, score a map with each, and publish the best model's.

    If ``prepared_dir`` contains saved candidates, they are used for scoring and fitting is skipped.
    """
    territory = Territory(spark, data_dir, prepared_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    models = SavedClassifiers(spark, prepared_dir, CANDIDATES) if prepared_dir else None
    if models is None or not models.exists:
        models = save_candidates(
            labelled_splits(territory, validation_year, tasks), out_dir, trees
        )
    scores = score_candidate_maps(territory, models, date)
    risk_maps = (
        Table(spark, out_dir, f"candidate_risk_maps/{date}").write(scores).read()
    )
    best_map_table = Table(spark, out_dir, f"selected_risk_map/{date}")
    best_map_table.write(risk_maps.filter("best").drop("best"), PROBABILITY_AGGS)
    return risk_maps


def forest_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
    validation_year: int = VALIDATION_YEAR,
    trees: int = TREES,
    tasks: int | None = None,
) -> DataFrame:
    """Explain the test-set probabilities of the forest and saved classifier with Shapley values.

    The forest is fitted on the training years, saved and reloaded before being explained. Land use
    is treated as a single feature with a null ``value``. Also writes a ranking of each model's
    features by mean absolute contribution.
    """
    territory = Territory(spark, data_dir, prepared_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    splits = labelled_splits(territory, validation_year, tasks)
    models = SavedClassifiers(spark, out_dir, FOREST).save(
        fit_candidates(splits, trees, ["forest"])
    )
    forest = models.load("forest")
    gain_fns = {"forest": partial(with_forest_gains, forest)}
    scorers = {
        "forest": partial(with_probability, forest),
        "saved": lambda df: df.withColumn("prob", territory.risk_model.probability()),
    }
    cases = " ".join(f"WHEN '{name}' THEN double({name})" for name in MODEL_INPUTS)

    def explain_model(name: str, scorer: Scorer) -> DataFrame:
        return estimate_shapley_values(
            splits.test,
            SAMPLE_KEY,
            EXPLAINED_FEATURES,
            scorer,
            with_gains=gain_fns.get(name),
        ).selectExpr(
            *(
                f"'{name}' AS model",
                *SAMPLE_KEY,
                "feature",
                f"CASE feature {cases} END AS value",
            ),
            *("contribution", "base", "prob"),
        )

    dfs = run_concurrently(
        spark, *(partial(explain_model, *item) for item in scorers.items())
    )
    shap_df = (
        Table(spark, out_dir, "shapley_values")
        .write(reduce(DataFrame.union, dfs))
        .read()
    )
    means = shap_df.groupBy("model", "feature").agg(
        expr("avg(abs(contribution)) AS importance")
    )
    Table(spark, out_dir, "shapley_ranking").write(
        means.selectExpr("*", IMPORTANCE_RANK)
    )
    return shap_df
