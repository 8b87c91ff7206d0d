"""Seeded sampling of negative examples, control days and nodes, and missing ignition causes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, expr, isnull

from gridrisk.domain import CAUSE_SHARES, DEFAULT_SEED
from gridrisk.functions.draws import sample_categorical, uniform
from gridrisk.functions.numeric import scaled
from gridrisk.operators.sampling import (
    to_negative_samples,
    sample_background_points,
    sample_weighted,
)
from gridrisk.plans.climate import compute_day_weights
from gridrisk.sources.outputs import Table
from gridrisk.territory import Territory
from gridrisk.workspace import materialized, resolve_output_folder


def negative_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample and write one negative (no-fire) example per fire, 70% of them in summer.

    Samples that match a fire's date and location are dropped without resampling.
    """
    fires = Territory(spark, data_dir).fires
    samples = sample_background_points(fires, seed)
    table = Table(spark, resolve_output_folder(spark, out_dir), "negative_samples")
    table.write(
        to_negative_samples(samples.points, fires),
        {"removed": f"{samples.size} - count(*)"},
    )
    return table.read()


def weighted_day_sample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one control day per fire, in proportion to each day's fire-weather weight."""
    territory = Territory(spark, data_dir)
    day_weights = materialized(
        compute_day_weights(territory.cube.current).select("date", "weight")
    )
    fires = territory.fires.select("event_id")
    return sample_weighted(
        fires, "event_id", day_weights, "date", seed=seed, resolution=2**-40
    )


def weighted_node_sample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one same-day control node per dated fire, weighted towards hot, dry nodes."""
    territory = Territory(spark, data_dir)
    weather_cols = ["temperature", "humidity"]
    current_readings = territory.cube.current
    readings = materialized(
        current_readings.selectExpr(
            "date AS matched_date", "node_id", *weather_cols
        ).dropna()
    )
    daily_min_max = readings.groupBy("matched_date").agg(
        *(
            expr(f"{stat}({c}) AS {c}_{stat}")
            for c in weather_cols
            for stat in ("min", "max")
        )
    )
    scaled_temp, scaled_humidity = (
        scaled(c, f"{c}_min", f"{c}_max") for c in weather_cols
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of readings.
    candidates = readings.join(broadcast(daily_min_max), "matched_date").select(
        "matched_date", "node_id", (scaled_temp + (1 - scaled_humidity)).alias("weight")
    )
    fires = territory.fires.filter("date IS NOT NULL").select(
        "event_id", territory.cube.calendar.nearest_column("date").alias("matched_date")
    )
    samples = sample_weighted(
        fires, "event_id", candidates, "node_id", ["matched_date"], seed
    )
    return samples.select("event_id", "matched_date", "node_id", "weight")


def impute_ignition_causes(fires: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Impute null ``ignition_cause`` values from ``CAUSE_SHARES`` and flag them as ``drawn``."""
    sampled_cause = sample_categorical(uniform("event_id", seed, "cause"), CAUSE_SHARES)
    return fires.withColumns(
        {
            "drawn": isnull("ignition_cause"),
            "ignition_cause": coalesce("ignition_cause", sampled_cause),
        }
    )


def ignition_cause_draw(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each fire's ignition cause, sampling missing values from a fixed distribution."""
    imputed = impute_ignition_causes(Territory(spark, data_dir).fires, seed)
    return imputed.select("event_id", "ignition_cause", "drawn")
