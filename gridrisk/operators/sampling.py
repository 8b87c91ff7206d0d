"""Reproducible negative (no-fire) sampling and weighted sampling."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    col,
    date_from_unix_date,
    expr,
    floor,
    get,
    least,
    when,
)

from gridrisk.domain import (
    DEFAULT_SEED,
    FIRE_FIELDS,
    SUMMER_MONTHS,
    DATE_LOCATION_COLUMNS,
)
from gridrisk.functions.dates import EPOCH, days_between
from gridrisk.functions.draws import uniform
from gridrisk.functions.sql import array_literal, double_literal
from gridrisk.operators.enrich import filter_located_points
from gridrisk.operators.joins import lookup, with_global_aggregates
from gridrisk.operators.ordering import with_running_totals
from gridrisk.session import get_shuffle_partitions, create_local_df

# Fraction of negative samples that fall in summer, and the decimal places of their coordinates.
SUMMER_SHARE = Fraction(7, 10)
COORDINATE_DECIMALS = 4

DRAWS_PER_TASK = 1_000_000
CANDIDATES_PER_SLOT = 8


def to_positive_samples(fires: DataFrame) -> DataFrame:
    """Label fires that have a date and coordinates as positive samples."""
    return filter_located_points(fires).selectExpr(
        "event_id AS sample_id", *FIRE_FIELDS, "1 AS target"
    )


def to_negative_samples(points: DataFrame, fires: DataFrame) -> DataFrame:
    """Label points ``(sample_id, date, lat, lon)`` as negative samples.

    Points with the same date and coordinates as a fire are excluded.
    """
    fire_keys = filter_located_points(fires).select(*DATE_LOCATION_COLUMNS)
    return lookup(
        filter_located_points(points),
        fire_keys,
        DATE_LOCATION_COLUMNS,
        ["sample_id"],
        "anti",
    ).selectExpr(
        "sample_id",
        *DATE_LOCATION_COLUMNS,
        "0D AS burned_area_ha",
        "0 AS duration_days",
        "string(NULL) AS ignition_cause",
        "0 AS target",
    )


def group_days_by_season(
    start_date: dt.date, end_date: dt.date
) -> dict[bool, list[dt.date]]:
    """Group the days in a date range into summer (True) and non-summer (False)."""
    days = days_between(start_date, end_date)
    return {
        is_summer: [d for d in days if (d.month in SUMMER_MONTHS) == is_summer]
        for is_summer in (True, False)
    }


@dataclass(frozen=True)
class SampledPoints:
    """Sampled points ``(sample_id, date, lat, lon)`` and their row count."""

    points: DataFrame
    size: int


def sample_background_points(
    fires: DataFrame, seed: int = DEFAULT_SEED
) -> SampledPoints:
    """Sample one random point per located fire, within the fires' bounding box and date range.

    Most points fall in summer. A season with no days in the date range gets no points.
    """
    spark = fires.sparkSession
    min_max_exprs = (
        f"{agg}({name})" for name in DATE_LOCATION_COLUMNS for agg in ("min", "max")
    )
    n, start_date, end_date, south, north, west, east = (
        filter_located_points(fires).selectExpr("count(*)", *min_max_exprs).first()
    )
    if n == 0:
        return SampledPoints(
            create_local_df(
                spark, [], "sample_id LONG, date DATE, lat DOUBLE, lon DOUBLE"
            ),
            0,
        )
    n_summer = int(n * SUMMER_SHARE)
    seasons = group_days_by_season(start_date, end_date)

    def sample_day(days: Sequence[dt.date]) -> Column:
        epoch_days = array_literal([(day - EPOCH).days for day in days] or [0], "INT")
        return get(
            expr(epoch_days), (uniform("id", seed, "date") * len(days)).cast("int")
        )

    def sample_coordinate(name: str, low: float, high: float) -> Column:
        value = low + uniform("id", seed, name) * (high - low)
        return bround(value, COORDINATE_DECIMALS).alias(name)

    start = 0 if seasons[True] else n_summer
    stop = n if seasons[False] else n_summer
    epoch_day = when(col("id") < n_summer, sample_day(seasons[True])).otherwise(
        sample_day(seasons[False])
    )
    points = spark.range(start, stop, numPartitions=1 + n // DRAWS_PER_TASK).select(
        col("id").alias("sample_id"),
        date_from_unix_date(epoch_day).alias("date"),
        sample_coordinate("lat", south, north),
        sample_coordinate("lon", west, east),
    )
    return SampledPoints(points, stop - start)


def sample_weighted(
    draws: DataFrame,
    draw_id: str,
    candidates: DataFrame,
    candidate_id: str,
    group_cols: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    resolution: float = 2**-28,
) -> DataFrame:
    """Sample one candidate per draw from its group, with replacement, in proportion to ``weight``.

    Uses inverse transform sampling: each candidate covers an interval of its group's cumulative
    weight. Weights are quantized to integer multiples of ``resolution``, so sums are exact in any
    order. The cumulative range is bucketed into slots holding a few candidates on average, and each
    draw picks a position and joins only to the candidates in that slot. Draws with no candidate of
    positive weight get nulls.
    """
    quantized = candidates.filter("weight > 0").selectExpr(
        "*",
        "1 AS _count",
        f"ceil(weight / {double_literal(resolution)}) AS _length",
        f"xxhash64({candidate_id}) AS _hash",
    )
    # Range-partition by hash so the candidate order does not depend on the partition count.
    hash_bucket = expr(
        f"floor(_hash / pow(2, 64) * {get_shuffle_partitions(draws.sparkSession)})"
    )
    slot_sql = (
        f"{{}} DIV (_length_total DIV _count_total * {CANDIDATES_PER_SLOT})".format
    )
    slots = (
        with_running_totals(
            quantized,
            ["_hash", candidate_id],
            ["_length", "_count"],
            group_cols,
            hash_bucket,
        )
        .selectExpr(
            "*", "_length_so_far - _length AS _first", "_length_so_far - 1 AS _last"
        )
        .selectExpr(
            "*",
            f"explode(sequence({slot_sql('_first')}, {slot_sql('_last')})) AS _slot",
        )
        .select(*candidates.columns, "_first", "_last", "_slot")
    )

    draw_totals = draws.select(draw_id, *group_cols)
    total_aggs = expr("sum(_length) AS _length_total"), expr(
        "sum(_count) AS _count_total"
    )
    if group_cols:
        draw_totals = lookup(
            draw_totals,
            quantized.groupBy(*group_cols).agg(*total_aggs),
            group_cols,
            [draw_id],
            "inner",
        )
    else:
        draw_totals = with_global_aggregates(draw_totals, *total_aggs, of=quantized)
    position = floor(uniform(draw_id, seed, candidate_id) * col("_length_total"))
    probes = draw_totals.withColumn(
        "_position", least(position, expr("_length_total - 1"))
    )
    probes = probes.selectExpr(
        draw_id, *group_cols, "_position", f"{slot_sql('_position')} AS _slot"
    )
    matches = (
        lookup(probes, slots, [*group_cols, "_slot"], [draw_id], "inner")
        .filter("_first <= _position AND _position <= _last")
        .select(
            draw_id, *(name for name in candidates.columns if name not in group_cols)
        )
    )
    return draws.join(matches, draw_id, "left")
