"""Fire probability scoring over the grid, for any dates and climate scenarios in one query plan."""

import datetime as dt
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridrisk.domain import (
    MUNICIPALITY_ATTRIBUTES,
    FIRE_WEATHER_VARIABLES,
    HUMIDITY_OFFSETS,
    TEMP_OFFSETS,
)
from gridrisk.functions.numeric import sigmoid
from gridrisk.functions.sql import double_literal
from gridrisk.models.linear import LinearModel
from gridrisk.operators.cube import NODE_PERIOD_KEY, Cube
from gridrisk.operators.enrich import (
    with_anomalies,
    with_anomalies_from_normals,
    with_municipality,
)
from gridrisk.operators.grid import Grid
from gridrisk.operators.joins import with_global_aggregates
from gridrisk.operators.polygons import Boundaries
from gridrisk.operators.raster import Raster

SCENARIO_COLUMNS = ("temp_offset", "humidity_offset")
PROBABILITY_AGGS = {
    "scored": "count(prob)",
    "min_prob": "min(prob)",
    "mean_prob": "avg(prob)",
    "max_prob": "max(prob)",
}


def build_static_features(
    grid: Grid,
    raster: Raster,
    boundaries: Boundaries,
    statistics: DataFrame,
    medians: DataFrame,
) -> DataFrame:
    """Enrich every node with its land use, municipality and municipal attributes.

    Missing attributes are imputed from ``medians``, the result of ``compute_column_medians`` on
    all statistics. Nodes with an imputed value are flagged as ``filled``.
    """
    key = ["node_id"]
    land_use_nodes = raster.with_land_use(grid.indexed_nodes, key)
    nodes = with_municipality(
        grid.nodes, key, boundaries, statistics, onto=land_use_nodes
    )
    median_exprs = (
        f"max(IF(item = '{name}', median, NULL)) AS {name}_median"
        for name in MUNICIPALITY_ATTRIBUTES
    )
    return with_global_aggregates(nodes, *median_exprs, of=medians).selectExpr(
        "node_id",
        "lat",
        "lon",
        "lat_idx",
        "lon_idx",
        "land_use",
        "municipality_id",
        *(
            f"coalesce(double({name}), {name}_median) AS {name}"
            for name in MUNICIPALITY_ATTRIBUTES
        ),
        f"{' OR '.join(f'{name} IS NULL' for name in MUNICIPALITY_ATTRIBUTES)} AS filled",
    )


def node_conditions(static_features: DataFrame, normals: DataFrame) -> DataFrame:
    """Return all scoring inputs except the daily weather, per node and calendar month."""
    return normals.join(static_features, "node_id")


def with_model_inputs(readings: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add the node's conditions and the anomalies from its normals for the month of ``date``."""
    return with_anomalies(
        readings, conditions.drop(*set(readings.columns) - set(NODE_PERIOD_KEY))
    )


def with_score(inputs: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``logit`` and ``prob``; both are null where an input is missing."""
    return inputs.withColumn("logit", model.value()).withColumn(
        "prob", sigmoid("logit")
    )


def scored(readings: DataFrame, conditions: DataFrame, model: LinearModel) -> DataFrame:
    """Return the readings with their model inputs and scores."""
    return with_score(with_model_inputs(readings, conditions), model)


def map_inputs(
    cube: Cube,
    static_features: DataFrame,
    dates: Sequence[dt.date],
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Build the classifier inputs for each requested ``date`` from the nearest available day.

    By default only nodes with a reading are returned, which is enough for aggregation. Pass
    ``nodes`` to include each of them on every date, with null weather where there is no reading.
    """
    cube = cube.having_any(FIRE_WEATHER_VARIABLES)
    conditions = node_conditions(
        static_features, cube.normals(day.month for day in dates)
    )
    return with_anomalies_from_normals(cube.snapshots(dates, nodes, conditions))


def build_scenario_grid(
    temp_offsets: Sequence[float] = TEMP_OFFSETS,
    humidity_offsets: Sequence[float] = HUMIDITY_OFFSETS,
) -> list[tuple[float, float]]:
    """Return every distinct combination of temperature and humidity offsets."""
    if not temp_offsets or not humidity_offsets:
        raise ValueError("scenarios need at least one offset of each kind")
    return sorted(set(product(temp_offsets, humidity_offsets)))


def _scenario_fields_sql(*offsets: float) -> str:
    """Return SQL for a scenario's two offsets, preserving integer types."""
    literals = (
        offset if isinstance(offset, int) else double_literal(offset)
        for offset in offsets
    )
    return ", ".join(
        f"{literal} AS {name}" for literal, name in zip(literals, SCENARIO_COLUMNS)
    )


def explode_scenarios(
    df: DataFrame, scenarios: Sequence[tuple[float, float]]
) -> DataFrame:
    """Explode each row into one per scenario, adding ``temp_offset`` and ``humidity_offset``."""
    structs = (f"struct({_scenario_fields_sql(t, h)})" for t, h in scenarios)
    return df.selectExpr("*", f"inline(array({', '.join(structs)}))")


def _logit_shift_sql(
    model: LinearModel, temp_offset: float | str, humidity_offset: float | str
) -> str:
    """Return SQL for the constant shift that a scenario adds to every logit.

    The model is linear, so the inputs need not be joined again. The temperature offset also
    applies to the temperature anomaly, and humidity is not clipped.
    """
    temp_slope = double_literal(
        model.slope("temperature") + model.slope("temperature_anom")
    )
    humidity_slope = double_literal(model.slope("humidity"))
    return f"({temp_offset} * {temp_slope} + {humidity_offset} * {humidity_slope})"


def score_scenarios(
    logits: DataFrame, model: LinearModel, scenarios: Sequence[tuple[float, float]]
) -> DataFrame:
    """Explode each row into one per scenario and compute ``prob`` from the shifted ``logit``."""
    prob = sigmoid(f"logit + {_logit_shift_sql(model, *SCENARIO_COLUMNS)}")
    return explode_scenarios(logits, scenarios).withColumn("prob", prob)


def summarize_scenarios(
    logits: DataFrame,
    model: LinearModel,
    scenarios: Sequence[tuple[float, float]],
    *group_cols: str,
) -> DataFrame:
    """Compute ``scored``, ``min_prob``, ``mean_prob`` and ``max_prob`` per group and scenario.

    Input rows are not exploded. A scenario multiplies a row's odds by a constant, so each adds one
    division to a single aggregation, and the minimum and maximum follow from those of the logit.
    """
    scenario_totals = (
        f"""struct({_scenario_fields_sql(t, h)},
                   sum(1 / (1 + odds_against * exp(-{_logit_shift_sql(model, t, h)}))) AS total)"""
        for t, h in scenarios
    )
    logit_aggs = ("count(logit) scored", "min(logit) low", "max(logit) high")
    shift = _logit_shift_sql(model, *SCENARIO_COLUMNS)
    return (
        logits.selectExpr(*group_cols, "logit", "exp(-logit) AS odds_against")
        .groupBy(*group_cols)
        .agg(
            *map(
                expr, (*logit_aggs, f"array({', '.join(scenario_totals)}) AS scenarios")
            )
        )
        .selectExpr("*", "inline(scenarios)")
        .select(
            *group_cols,
            *SCENARIO_COLUMNS,
            "scored",
            sigmoid(f"low + {shift}").alias("min_prob"),
            expr("try_divide(total, scored) AS mean_prob"),
            sigmoid(f"high + {shift}").alias("max_prob"),
        )
    )
