"""Municipality-level risk and fire history metrics for the dashboard and reports."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit

from gridrisk.domain import (
    MUNICIPALITY_ATTRIBUTES,
    FIRE_SEASON_MONTHS,
    START_DATE,
    HUMIDITY_OFFSETS,
    END_DATE,
    TEMP_OFFSETS,
)
from gridrisk.functions.dates import days_between
from gridrisk.functions.text import (
    format_scenario_label,
    format_decimal,
    format_thousands,
)
from gridrisk.operators import risk
from gridrisk.operators.cube import cross_join_days
from gridrisk.operators.enrich import deduplicate_statistics, with_anomalies
from gridrisk.operators.joins import spread, with_global_aggregates
from gridrisk.operators.quality import value_counts
from gridrisk.operators.risk import SCENARIO_COLUMNS
from gridrisk.plans.scenarios import SCENARIO_DATE
from gridrisk.session import run_concurrently
from gridrisk.sources import files
from gridrisk.sources.outputs import VersionedOutput, Table
from gridrisk.territory import Territory
from gridrisk.workspace import materialized, resolve_output_folder

MUNICIPALITY_KEY = "municipality_id"


def count_yearly_fires(territory: Territory) -> DataFrame:
    """Count fires per municipality and ``year``; ``year`` is null for fires with no date."""
    fires = territory.fires.selectExpr("*", "year(date) AS year")
    matched_fires = territory.boundaries.containing(fires, ["event_id", "year"])
    return matched_fires.groupBy(MUNICIPALITY_KEY, "year").agg(
        count("*").alias("fires")
    )


def _with_year_range(df: DataFrame, territory: Territory) -> DataFrame:
    """Add a ``years`` array spanning the earliest to the latest fire in the dataset."""
    return with_global_aggregates(
        df, "sequence(year(min(date)), year(max(date))) years", of=territory.fires
    )


def _count_nodes(territory: Territory) -> DataFrame:
    return value_counts(territory.static_nodes, MUNICIPALITY_KEY).withColumnRenamed(
        "n", "nodes"
    )


def _get_municipality_scores(
    territory: Territory, dates: Sequence[dt.date]
) -> DataFrame:
    return territory.risk_maps(dates).filter(f"{MUNICIPALITY_KEY} IS NOT NULL")


def municipality_fire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled yearly fire counts per municipality, with a global max to scale charts."""
    territory = Territory(spark, data_dir)
    counts = materialized(count_yearly_fires(territory).filter("year IS NOT NULL"))
    municipality_ids = territory.statistics.select(MUNICIPALITY_KEY).dropna().distinct()
    history = (
        _with_year_range(municipality_ids, territory)
        .selectExpr(MUNICIPALITY_KEY, "explode(years) AS year")
        .join(counts, [MUNICIPALITY_KEY, "year"], "left")
        .fillna(0, ["fires"])
    )
    return with_global_aggregates(
        history, "coalesce(max(fires), 0) AS global_max", of=counts
    )


def municipality_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    date: dt.date = SCENARIO_DATE,
    temp_offset: float = 0,
    humidity_offset: float = 0,
) -> DataFrame:
    """Return each municipality's statistics, historical fire count and mean risk on ``date``.

    Risk is scored under the scenario defined by ``temp_offset`` and ``humidity_offset``.
    """
    territory = Territory(spark, data_dir, prepared_dir)
    territory.prepare("calendar", "static_nodes", "risk_model")
    cube, model = territory.cube, territory.risk_model
    weather = with_anomalies(cube.snapshots([date]), cube.normals([date.month]))
    nodes = territory.static_nodes.filter(f"{MUNICIPALITY_KEY} IS NOT NULL").join(
        weather, "node_id", "left"
    )
    logits = nodes.withColumn("logit", model.value())
    scores = risk.score_scenarios(logits, model, [(temp_offset, humidity_offset)])
    mean_risk = scores.groupBy(MUNICIPALITY_KEY).agg(
        count("*").alias("nodes"), avg("prob").alias("avg_risk")
    )
    fire_counts = value_counts(
        territory.boundaries.containing(territory.fires, ["event_id"]), MUNICIPALITY_KEY
    )
    return (
        deduplicate_statistics(territory.statistics)
        .join(fire_counts.withColumnRenamed("n", "fires"), MUNICIPALITY_KEY, "left")
        .join(mean_risk, MUNICIPALITY_KEY, "left")
        .fillna(0, ["fires", "nodes"])
    )


def municipality_daily_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    first: dt.date = START_DATE,
    last: dt.date = END_DATE,
) -> DataFrame:
    """Compute the daily mean and maximum risk for each municipality with at least one node."""
    territory = Territory(spark, data_dir, prepared_dir).keeping_static_nodes()
    dates = days_between(first, last)
    agg_exprs = (
        "count(prob) AS scored",
        "avg(prob) AS avg_risk",
        "max(prob) AS max_risk",
    )
    daily_risk = (
        _get_municipality_scores(territory, dates)
        .groupBy(MUNICIPALITY_KEY, "date")
        .agg(*map(expr, agg_exprs))
    )
    return (
        cross_join_days(
            _count_nodes(territory), dates, MUNICIPALITY_KEY, like=territory.grid.nodes
        )
        .join(daily_risk, [MUNICIPALITY_KEY, "date"], "left")
        .fillna(0, ["scored"])
    )


def _compute_scenario_means(
    territory: Territory,
    dates: Sequence[dt.date],
    scenarios: Sequence[tuple[float, float]],
) -> DataFrame:
    """Return the scored ``node_days`` count and ``avg_risk`` per municipality and scenario."""
    logits = _get_municipality_scores(territory, dates).select(
        MUNICIPALITY_KEY, "logit"
    )
    summaries = risk.summarize_scenarios(
        logits, territory.risk_model, scenarios, MUNICIPALITY_KEY
    )
    return summaries.selectExpr(
        MUNICIPALITY_KEY,
        *SCENARIO_COLUMNS,
        "scored AS node_days",
        "mean_prob AS avg_risk",
    )


def scenario_municipality_uplift(
    spark: SparkSession,
    data_dir: str,
    *,
    prepared_dir: str | None = None,
    temp_offsets: Sequence[float] = TEMP_OFFSETS,
    humidity_offsets: Sequence[float] = HUMIDITY_OFFSETS,
) -> DataFrame:
    """Compute the uplift in mean fire-season risk over baseline, per municipality and scenario."""
    territory = Territory(spark, data_dir, prepared_dir).keeping_static_nodes()
    dates = [
        day for day in territory.cube.calendar.days if day.month in FIRE_SEASON_MONTHS
    ]
    scenarios = sorted(
        {(0, 0), *risk.build_scenario_grid(temp_offsets, humidity_offsets)}
    )
    baseline_expr = "max(IF(temp_offset = 0 AND humidity_offset = 0, avg_risk, NULL))"
    return (
        risk.explode_scenarios(
            _count_nodes(territory).select(MUNICIPALITY_KEY), scenarios
        )
        .join(
            _compute_scenario_means(territory, dates, scenarios),
            [MUNICIPALITY_KEY, *SCENARIO_COLUMNS],
            "left",
        )
        .fillna(0, ["node_days"])
        .selectExpr(
            "*",
            f"avg_risk - {baseline_expr} OVER (PARTITION BY {MUNICIPALITY_KEY}) AS uplift",
        )
    )


def _with_fire_history(territory: Territory) -> DataFrame:
    """Return municipality attributes with total ``fires`` and yearly counts as ``history``."""
    fire_counts = (
        count_yearly_fires(territory)
        .groupBy(MUNICIPALITY_KEY)
        .agg(
            expr("sum(fires) AS fires"),
            expr(
                "collect_list(struct(year, fires)) FILTER (WHERE year IS NOT NULL) AS by_year"
            ),
        )
    )
    profiles = (
        deduplicate_statistics(territory.statistics)
        .join(fire_counts, MUNICIPALITY_KEY, "left")
        .fillna(0, ["fires"])
    )
    history_expr = (
        "transform(years, year -> coalesce(map_from_entries(by_year)[year], 0))"
    )
    return _with_year_range(profiles, territory).selectExpr(
        "*", f"coalesce({history_expr}, array()) AS history"
    )


def _get_reports_table(spark: SparkSession, out_dir: str, date: dt.date) -> Table:
    return Table(
        spark,
        out_dir,
        f"municipality_reports/{date}",
        sort_by=[MUNICIPALITY_KEY, *SCENARIO_COLUMNS],
    )


def municipality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
    date: dt.date = SCENARIO_DATE,
) -> DataFrame:
    """Write the text of the one-page risk report for every municipality and climate scenario."""
    territory = Territory(spark, data_dir, prepared_dir)
    scenarios = risk.build_scenario_grid()
    mean_risk = _compute_scenario_means(territory, [date], scenarios)
    reports = (
        risk.explode_scenarios(_with_fire_history(territory), scenarios)
        .join(mean_risk, [MUNICIPALITY_KEY, *SCENARIO_COLUMNS], "left")
        .select(
            MUNICIPALITY_KEY,
            *SCENARIO_COLUMNS,
            lit(date).alias("date"),
            format_scenario_label(*SCENARIO_COLUMNS).alias("scenario"),
            format_thousands("population").alias("population"),
            format_thousands("gdp_per_capita", "€").alias("gdp_per_capita"),
            format_decimal("infrastructure_density", 2).alias("infrastructure_density"),
            expr("string(fires) AS fires"),
            format_decimal("avg_risk", 3).alias("avg_risk"),
            "history",
        )
    )
    return (
        _get_reports_table(spark, resolve_output_folder(spark, out_dir), date)
        .write(reports)
        .read()
    )


def fetch_report(
    spark: SparkSession, out_dir: str, municipality_id: str, date: dt.date
) -> DataFrame:
    """Read a municipality's stored reports for ``date``, one row per scenario."""
    return (
        _get_reports_table(spark, out_dir, date)
        .read()
        .filter(col(MUNICIPALITY_KEY) == municipality_id)
    )


def dashboard_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    prepared_dir: str | None = None,
    date: dt.date = SCENARIO_DATE,
    temp_offsets: Sequence[float] = TEMP_OFFSETS,
    humidity_offsets: Sequence[float] = HUMIDITY_OFFSETS,
) -> DataFrame:
    """Publish the risk map and municipality profiles for each scenario on ``date``.

    Returns the profiles, which include the min, mean and max of each scenario's full map. Maps
    and profiles replace any existing snapshot for the date in a single commit.
    """
    territory = Territory(spark, data_dir, prepared_dir).keeping_static_nodes()
    model = territory.risk_model
    scenarios = risk.build_scenario_grid(temp_offsets, humidity_offsets)
    scores = territory.risk_maps([date], territory.grid.nodes)
    logits = materialized(
        scores.select("node_id", "lat", "lon", MUNICIPALITY_KEY, "logit")
    )
    maps = risk.score_scenarios(
        spread(logits, "node_id", len(scenarios)), model, scenarios
    )
    municipality_summary = risk.summarize_scenarios(
        logits, model, scenarios, MUNICIPALITY_KEY
    )
    global_summary = risk.summarize_scenarios(logits, model, scenarios).selectExpr(
        *SCENARIO_COLUMNS,
        *(f"{stat}_prob AS map_{stat}" for stat in ("min", "mean", "max")),
    )
    municipalities = _with_fire_history(territory).join(
        _count_nodes(territory), MUNICIPALITY_KEY, "left"
    )
    profiles = (
        risk.explode_scenarios(municipalities, scenarios)
        .join(municipality_summary, [MUNICIPALITY_KEY, *SCENARIO_COLUMNS], "left")
        .join(broadcast(global_summary), list(SCENARIO_COLUMNS))
        .fillna(0, ["nodes", "scored"])
        .select(
            MUNICIPALITY_KEY,
            *SCENARIO_COLUMNS,
            lit(date).alias("date"),
            lit(territory.cube.calendar.nearest(date))
            .cast("date")
            .alias("matched_date"),
            *MUNICIPALITY_ATTRIBUTES,
            *("fires", "history", "nodes", "scored"),
            col("mean_prob").alias("avg_risk"),
            *("map_min", "map_mean", "map_max"),
        )
    )

    def write_snapshot(folder: str) -> None:
        maps_writer = maps.select(
            "node_id", "lat", "lon", "prob", *SCENARIO_COLUMNS
        ).write
        profiles_writer = profiles.sortWithinPartitions(
            MUNICIPALITY_KEY, *SCENARIO_COLUMNS
        ).write
        run_concurrently(
            spark,
            lambda: maps_writer.parquet(
                files.join(folder, "maps"), partitionBy=list(SCENARIO_COLUMNS)
            ),
            lambda: profiles_writer.parquet(files.join(folder, "profiles")),
        )

    out_dir = resolve_output_folder(spark, out_dir)
    VersionedOutput(spark, out_dir, f"dashboard/{date}").publish(write_snapshot)
    return fetch_snapshot(spark, out_dir, date, "profiles")


def fetch_snapshot(
    spark: SparkSession, out_dir: str, date: dt.date, part: str, **wanted: float | str
) -> DataFrame:
    """Read a date's published ``maps`` or ``profiles``, applying ``wanted`` as equality filters."""
    df = spark.read.parquet(
        files.join(VersionedOutput(spark, out_dir, f"dashboard/{date}").folder, part)
    )
    for name, value in wanted.items():
        df = df.filter(col(name) == value)
    return df
