"""Feature tables for model training."""

import datetime as dt
import logging
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridrisk.domain import (
    MUNICIPALITY_ATTRIBUTES,
    DEFAULT_SEED,
    FIRE_FIELDS,
    LAND_USE_LABELS,
    LOCATION_FEATURES,
    SAMPLE_KEY,
    UNKNOWN_LAND_USE,
    VARIABLES,
    WEATHER_FEATURES,
)
from gridrisk.functions.numeric import scaled
from gridrisk.operators.cube import Cube
from gridrisk.operators.enrich import (
    filter_located_points,
    with_municipality,
    with_weather,
)
from gridrisk.operators.joins import with_global_min_max
from gridrisk.operators.sampling import (
    to_negative_samples,
    to_positive_samples,
    sample_background_points,
)
from gridrisk.schemas import FEATURE_TABLE_SCHEMA
from gridrisk.session import run_concurrently
from gridrisk.sources.csv import read_csv, write_csv
from gridrisk.sources.outputs import PARTITION_BY_YEAR, VersionedOutput, Table
from gridrisk.territory import STORED_FEATURES, Territory
from gridrisk.workspace import materialized, resolve_output_folder

log = logging.getLogger(__name__)

_SUMMARY_AGGS = {
    "positives": "count_if(target = 1)",
    "negatives": "count_if(target = 0)",
    "first_date": "min(date)",
    "last_date": "max(date)",
    "min_fwi": "min(fwi)",
    "max_fwi": "max(fwi)",
    **{
        label: f"count_if(land_use = '{label}')"
        for label in (*LAND_USE_LABELS.values(), UNKNOWN_LAND_USE)
    },
}


def build_samples(territory: Territory, no_fire_points: DataFrame) -> DataFrame:
    """Union the fires (``target`` 1) with the no-fire points that match no fire (``target`` 0)."""
    return to_positive_samples(territory.fires).union(
        to_negative_samples(no_fire_points, territory.fires)
    )


def build_labelled_features(
    territory: Territory, no_fire_points: DataFrame | None = None
) -> DataFrame:
    """Build features for all fires and ``no_fire_points``, which defaults to the logged points."""
    if no_fire_points is None:
        no_fire_points = territory.no_fire_points
    samples, _ = run_concurrently(
        territory.spark,
        lambda: materialized(build_samples(territory, no_fire_points)),
        lambda: territory.prepare("calendar", "axes", "raster", "boundaries"),
    )
    # Joins sort by the join key, which is much faster with the high-cardinality column first.
    return territory.with_features(samples, ["sample_id", "target"])


def fire_features(territory: Territory) -> DataFrame:
    """Build features for fires only."""
    return territory.with_features(to_positive_samples(territory.fires), ["sample_id"])


def get_feature_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the stored feature table, partitioned by year to allow partition pruning."""
    table = Table(
        spark, out_dir, STORED_FEATURES, FEATURE_TABLE_SCHEMA, PARTITION_BY_YEAR
    )
    table.in_place = True
    return table


def load_or_build_features(
    territory: Territory, fires_only: bool = False, date_filter: str = "true"
) -> DataFrame:
    """Load the prepared feature table if it exists, otherwise build the features.

    A prepared table avoids reading source tables. ``date_filter`` is a SQL predicate on ``date``.
    """
    if territory.prepared_dir is not None:
        table = get_feature_table(territory.spark, territory.prepared_dir)
        if table.exists:
            return (
                table.read()
                .filter(date_filter)
                .filter("target = 1" if fires_only else "true")
            )
    territory = copy(territory)
    territory.fires = territory.fires.filter(date_filter)
    if fires_only:
        return fire_features(territory)
    return build_labelled_features(
        territory, territory.no_fire_points.filter(date_filter)
    )


def store_labelled_features(territory: Territory, out_dir: str) -> Table:
    """Write the feature table for the fires and the logged no-fire points."""
    points = territory.no_fire_points
    return _store_feature_table(territory, out_dir, points, points.count())


def store_sampled_features(
    territory: Territory, out_dir: str, seed: int = DEFAULT_SEED
) -> Table:
    """Write the feature table for the fires and an equal number of sampled no-fire points."""
    sample = sample_background_points(territory.fires, seed)
    return _store_feature_table(territory, out_dir, sample.points, sample.size)


def _store_feature_table(
    territory: Territory, out_dir: str, no_fire_points: DataFrame, n_no_fire: int
) -> Table:
    features = build_labelled_features(territory, no_fire_points)
    table = get_feature_table(territory.spark, out_dir).write(
        features, _SUMMARY_AGGS, no_fire_points=n_no_fire
    )
    n_removed = n_no_fire - table.properties["summary"]["negatives"]
    log.info(
        "%d of %d no-fire points equalled a fire and were removed", n_removed, n_no_fire
    )
    return table


def export_csv(feature_table: Table, out_dir: str) -> str:
    """Write a feature table as CSV files with a header and return their directory."""
    output = VersionedOutput(feature_table.spark, out_dir, "features_csv")
    return output.publish(partial(write_csv, feature_table.read()))


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    csv: bool = False,
) -> DataFrame:
    """Build and store training features for fires and an equal number of sampled no-fire points.

    If ``csv`` is true, the table is also exported as CSV.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = store_sampled_features(
        Territory(spark, data_dir, prepared_dir), out_dir, seed
    )
    if csv:
        export_csv(table, out_dir)
    return table.read()


def labelled_features(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Build and store the training table from fires and logged no-fire points, without sampling."""
    territory = Territory(spark, data_dir, prepared_dir)
    return store_labelled_features(
        territory, resolve_output_folder(spark, out_dir)
    ).read()


def feature_csv_export(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the labelled feature table as CSV and return the rows read back from the files."""
    out_dir = resolve_output_folder(spark, out_dir)
    table = store_labelled_features(Territory(spark, data_dir), out_dir)
    return read_csv(spark, export_csv(table, out_dir), FEATURE_TABLE_SCHEMA)


def sample_attribute_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fires and no-fire points with municipality attributes scaled to 0..1, for dot maps.

    This is a visual check of the spatial join: points within a boundary should share a colour.
    Scaling uses the points' own min and max, so the scale differs from ``choropleth_table``.
    """
    territory = Territory(spark, data_dir)
    points = build_samples(territory, territory.no_fire_points).select(
        *SAMPLE_KEY, "lat", "lon"
    )
    enriched = with_municipality(
        points, SAMPLE_KEY, territory.boundaries, territory.statistics
    )
    enriched = materialized(enriched.drop("feature_id"))
    scaled_cols = (
        scaled(a, f"{a}_low", f"{a}_high", 0).alias(f"{a}_scaled")
        for a in MUNICIPALITY_ATTRIBUTES
    )
    return with_global_min_max(enriched, MUNICIPALITY_ATTRIBUTES).select(
        *enriched.columns, *scaled_cols
    )


def refresh_fire_features(territory: Territory, table: Table) -> Table:
    """Upsert enriched fires into ``table``, recording the ``action`` taken for each fire.

    Any new reading changes a monthly normal, so weather features are recomputed for all fires. Land
    use and municipality are looked up for new fires only.
    """
    join_keys = ["event_id"]
    fires = filter_located_points(territory.fires)
    columns = (*FIRE_FIELDS, *WEATHER_FEATURES, *LOCATION_FEATURES)
    if not table.exists:
        merged = territory.with_features(fires, join_keys)
        action = "'inserted'"
    else:
        existing = table.read()
        new_fires = materialized(fires.join(existing, join_keys, "anti"))
        old_values = f"struct({', '.join(VARIABLES)}) AS before"
        enriched = existing.selectExpr(
            *fires.columns, *LOCATION_FEATURES, old_values
        ).unionByName(
            territory.with_places(new_fires, join_keys), allowMissingColumns=True
        )
        points = existing.select(*fires.columns).union(new_fires)
        merged = with_weather(
            points, join_keys, territory.cube, territory.grid, onto=enriched
        )
        is_unchanged = " AND ".join(f"{name} <=> before.{name}" for name in VARIABLES)
        action = (
            f"IF(before IS NULL, 'inserted', IF({is_unchanged}, 'kept', 'corrected'))"
        )
    counts = {
        name: f"count_if(action = '{name}')"
        for name in ("inserted", "corrected", "kept")
    }
    return table.write(
        merged.selectExpr(*join_keys, f"{action} AS action", *columns), counts
    )


def fire_features_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_built_at: dt.datetime = dt.datetime(2023, 8, 1),
) -> DataFrame:
    """Refresh the stored fire features with new fires, late reports and weather corrections.

    If the table does not exist yet, it is bootstrapped from data that arrived before
    ``first_built_at``. The previous version stays readable until the refresh is complete.
    """
    table = Table(spark, resolve_output_folder(spark, out_dir), "fire_features")
    if not table.exists:
        cutoff = f"TIMESTAMP_NTZ '{first_built_at}'"
        snapshot = Territory(spark, data_dir)
        snapshot.cube = Cube(snapshot.cube.readings.filter(f"received_at < {cutoff}"))
        reports = snapshot.tables.read("fire_events")
        snapshot.fires = reports.filter(f"reported_at < {cutoff}").drop("reported_at")
        refresh_fire_features(snapshot, table)
    territory = Territory(spark, data_dir).prepare(
        "calendar", "axes", "raster", "boundaries"
    )
    return refresh_fire_features(territory, table).read()
