"""Fire risk under warmer and drier climate scenarios."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridrisk.domain import START_DATE, HUMIDITY_OFFSETS, END_DATE, TEMP_OFFSETS
from gridrisk.functions.dates import days_between
from gridrisk.operators.joins import spread
from gridrisk.operators.risk import (
    SCENARIO_COLUMNS,
    build_scenario_grid,
    summarize_scenarios,
    score_scenarios,
)
from gridrisk.territory import Territory
from gridrisk.workspace import materialized

log = logging.getLogger(__name__)

SCENARIO_DATE = dt.date(2023, 7, 15)


def scenario_risk_map(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    date: dt.date = SCENARIO_DATE,
    temp_offsets: Sequence[float] = TEMP_OFFSETS,
    humidity_offsets: Sequence[float] = HUMIDITY_OFFSETS,
) -> DataFrame:
    """Return each climate scenario's risk map for ``date`` and log its min, mean and max."""
    territory = Territory(spark, data_dir, prepared_dir)
    scores = territory.risk_maps([date], territory.grid.nodes.select("node_id"))
    scenarios = build_scenario_grid(temp_offsets, humidity_offsets)
    logits = materialized(scores.select("node_id", "logit"))
    maps = score_scenarios(
        spread(logits, "node_id", len(scenarios)), territory.risk_model, scenarios
    )
    for summary in sorted(
        summarize_scenarios(logits, territory.risk_model, scenarios).collect()
    ):
        log.info(
            "%+g °C, %+g %% humidity: %d nodes, lowest %s, mean %s, highest %s",
            *summary,
        )
    return maps.select(*SCENARIO_COLUMNS, "node_id", "prob")


def scenario_risk_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    first: dt.date = START_DATE,
    last: dt.date = END_DATE,
    temp_offsets: Sequence[float] = TEMP_OFFSETS,
    humidity_offsets: Sequence[float] = HUMIDITY_OFFSETS,
) -> DataFrame:
    """Compute the territory-wide min, mean and max risk per date and climate scenario."""
    territory = Territory(spark, data_dir, prepared_dir)
    dates = days_between(first, last)
    scenarios = build_scenario_grid(temp_offsets, humidity_offsets)
    logits = territory.risk_maps(dates).select("date", "logit")
    date_spine = territory.cube.matched_days(dates).selectExpr(
        "date", "double(NULL) AS logit"
    )
    return summarize_scenarios(
        logits.union(date_spine), territory.risk_model, scenarios, "date"
    )
