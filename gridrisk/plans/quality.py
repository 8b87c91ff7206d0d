"""Validation and profiling of the source datasets."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, lit

from gridrisk.domain import MUNICIPALITY_ATTRIBUTES, FIRE_FIELDS, VARIABLES
from gridrisk.functions.sql import array_literal
from gridrisk.operators import quality
from gridrisk.operators.joins import with_global_aggregates
from gridrisk.operators.ordering import compute_column_medians, compute_grouped_medians
from gridrisk.operators.quality import Box, profile_columns, value_counts
from gridrisk.operators.raster import Raster
from gridrisk.session import run_concurrently, create_local_df
from gridrisk.sources.catalog import Catalog
from gridrisk.sources.outputs import VersionedOutput, Table
from gridrisk.territory import Territory
from gridrisk.workspace import materialized, resolve_output_folder

log = logging.getLogger(__name__)

DATASETS = ("climate", "fire_events", "land_use", "socioeconomic")


def validate_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the climate cube's schema, period, completeness and range checks."""
    read_table = Catalog(spark, data_dir).read_undeclared
    return quality.check_climate(
        read_table("climate_readings"), read_table("grid_nodes")
    )


def validate_fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the fire events' schema, completeness, value and location checks."""
    read_table = Catalog(spark, data_dir).read_undeclared
    return quality.check_fires(
        read_table("fire_events"), Box.around(read_table("grid_nodes"))
    )


def validate_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data quality checks on the climate, fire, land-use and socioeconomic datasets.

    Failed checks are logged at the end and do not fail the job.
    """
    territory = Territory(spark, data_dir)
    read_table = territory.tables.read_undeclared
    nodes = read_table("grid_nodes")
    grid_bbox = Box.around(nodes)
    checks = {
        "climate": lambda: quality.check_climate(
            read_table("climate_readings"), nodes
        ).collect(),
        "fire_events": lambda: quality.check_fires(
            read_table("fire_events"), grid_bbox
        ).collect(),
        "land_use": lambda: quality.check_land_use(
            read_table("land_use_pixels"), territory.raster.header, grid_bbox
        ).collect(),
        "socioeconomic": lambda: quality.check_statistics(
            read_table("socioeconomic")
        ).collect(),
    }
    check_results = [
        (dataset, result.check_name, result.passed)
        for dataset, results in zip(checks, run_concurrently(spark, *checks.values()))
        for result in results
    ]
    if failed := [
        f"{dataset}.{name}" for dataset, name, passed in check_results if not passed
    ]:
        log.warning(
            "%d of %d checks failed: %s",
            len(failed),
            len(check_results),
            ", ".join(failed),
        )
    else:
        log.info("all %d checks passed", len(check_results))
    return create_local_df(
        spark, check_results, "dataset STRING, check_name STRING, passed BOOLEAN"
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def profile_datasets(territory: Territory) -> DataFrame:
    """Compute column statistics and category counts, one row per ``dataset`` and ``item``."""

    def profile_with_medians(
        df: DataFrame, columns: Sequence[str], numeric_cols: Sequence[str]
    ) -> DataFrame:
        medians = broadcast(compute_column_medians(df, numeric_cols))
        return profile_columns(df, columns).join(medians, "item", "left")

    cube = territory.cube
    nodes = territory.grid.nodes
    fires = territory.fires
    pixels = territory.tables.read_verbatim("land_use_pixels")
    class_counts = with_global_aggregates(
        value_counts(pixels, "code"), "sum(n) AS pixels"
    )
    profiles_by_dataset = {
        "climate": [
            profile_columns(cube.current, VARIABLES),
            profile_columns(cube.readings.select("date").distinct(), ["date"]),
            *(
                profile_columns(nodes.select(axis).distinct(), [axis])
                for axis in ("lat", "lon")
            ),
        ],
        "fire_events": [
            profile_with_medians(
                fires, FIRE_FIELDS, ["burned_area_ha", "duration_days"]
            ),
            value_counts(fires, "ignition_cause").selectExpr(
                "'cause=' || ignition_cause item", "n"
            ),
        ],
        "land_use": [
            class_counts.selectExpr(
                "'class=' || code AS item", "n", "n / pixels AS share"
            )
        ],
        "socioeconomic": [
            profile_with_medians(
                territory.statistics,
                ("municipality_id", *MUNICIPALITY_ATTRIBUTES),
                MUNICIPALITY_ATTRIBUTES,
            )
        ],
    }
    profiles = [
        _union_all(dfs).withColumn("dataset", lit(name))
        for name, dfs in profiles_by_dataset.items()
    ]
    metric_cols = ("n", "missing", "low", "high", "median", "share")
    return _union_all(profiles).select("dataset", "item", *metric_cols)


def _format_profile_line() -> Column:
    """Format a ``profile_datasets`` row as a line of text, with category values JSON-quoted."""

    def format_value(column: str) -> str:
        date_expr = f"string(date_from_unix_date(int({column})))"
        return f"IF(item = 'date', {date_expr}, format_number({column}, 2))"

    quoted_category = "btrim(to_json(array(substr(item, instr(item, '=') + 1))), '[]')"
    label_expr = f"IF(contains(item, '='), substring_index(item, '=', 1) || ' ' || {quoted_category}, item)"
    metric_exprs = (
        "'n ' || format_number(n, 0)",
        "'missing ' || format_number(missing, 0)",
        f"'from ' || {format_value('low')} || ' to ' || {format_value('high')}",
        f"'median ' || {format_value('median')}",
        "format_number(100 * share, 1) || '%'",
    )
    return expr(f"{label_expr} || ': ' || concat_ws(', ', {', '.join(metric_exprs)})")


def build_report_lines(profiles: DataFrame, raster: Raster) -> DataFrame:
    """Build the ordered report lines: each dataset's columns, then its categories by frequency."""
    epsg = raster.header.epsg
    headings = {name: ["", name, "-" * len(name)] for name in DATASETS}
    headings[DATASETS[0]].insert(0, "Data quality report")
    headings["land_use"] += [
        "shape: {} rows x {} columns".format(*raster.shape),
        f"coordinate reference system: {f'EPSG:{epsg}' if epsg else 'not stated'}",
        "bounds: west {:g}, south {:g}, east {:g}, north {:g}".format(*raster.bounds),
    ]
    heading_rows = create_local_df(
        profiles.sparkSession,
        [
            (name, 0, *line)
            for name, lines in headings.items()
            for line in enumerate(lines)
        ],
        "dataset STRING, part INT, place BIGINT, line STRING",
    )
    section_order = expr("IF(missing IS NULL, 2, 1)")
    item_rows = profiles.select(
        "dataset", section_order, -col("n"), _format_profile_line()
    )
    return heading_rows.union(item_rows).orderBy(*heading_rows.columns).select("line")


def data_quality_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Profile the four source datasets and write a metrics table and a text report.

    The report lists every category, so a large report may span multiple ordered part files.
    """
    territory = Territory(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    table = Table(spark, out_dir, "quality_profile")
    run_concurrently(
        spark,
        lambda: table.write(profile_datasets(territory)),
        lambda: territory.raster.shape,
    )
    report = VersionedOutput(spark, out_dir, "quality_report")
    report.publish(build_report_lines(table.read(), territory.raster).write.text)
    log.info("the quality report is in %s", report.folder)
    return table.read()


def node_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw reading volume, gaps and values per node and variable to find faulty sensors.

    All rows are included, even reissued readings. To handle skew, values are pre-aggregated to
    counts and the median is computed by bucketing, so a hot node is never sorted in one task.
    """
    catalog = Catalog(spark, data_dir)
    readings = catalog.read("climate_readings")
    volume = (
        readings.groupBy("node_id", "date", "reading_id")
        .count()
        .groupBy("node_id", "date")
        .agg(expr("sum(count) AS n_rows"), expr("count(*) AS readings"))
        .groupBy("node_id")
        .agg(
            *map(
                expr, ("sum(n_rows) n_rows", "sum(readings) readings", "count(*) days")
            )
        )
    )
    series_key = ["node_id", "position"]
    counts = (
        readings.selectExpr(
            "node_id", f"posexplode(array({', '.join(VARIABLES)})) (position, value)"
        )
        .filter("node_id IS NOT NULL AND value IS NOT NULL")
        .groupBy(*series_key, "value")
        .agg(count("*").alias("n"))
    )
    agg_exprs = (
        f"struct({i} position, count({v}) present, min({v}) low, max({v}) high, avg({v}) mean)"
        for i, v in enumerate(VARIABLES)
    )
    variable_stats = (
        readings.groupBy("node_id")
        .agg(expr(f"array({', '.join(agg_exprs)}) AS variables"))
        .selectExpr("node_id", "inline(variables)")
    )
    nodes = catalog.read_verbatim("grid_nodes").select("node_id")
    return (
        with_global_aggregates(
            nodes, "count(DISTINCT date) AS stored_days", of=readings
        )
        .join(volume, "node_id", "left")
        .selectExpr(
            "*",
            f"posexplode({array_literal(VARIABLES, 'STRING')}) (position, variable)",
        )
        .join(variable_stats, series_key, "left")
        .join(
            compute_grouped_medians(materialized(counts), series_key),
            series_key,
            "left",
        )
        .fillna(0, ["n_rows", "readings", "days", "present"])
        .selectExpr(
            "node_id",
            "variable",
            "n_rows",
            "readings",
            "days",
            "stored_days - days AS absent_days",
            "n_rows - present AS missing",
            "double(low) AS low",
            "double(high) AS high",
            "mean",
            "median",
        )
    )
