import datetime as dt
import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, floor

from gridrisk.functions import dates, numeric, sql, text, weather
from gridrisk.functions.draws import sample_categorical, uniform
from gridrisk.functions.geometry import area_and_centroid, parse_shape
from gridrisk.operators.cube import Calendar
from gridrisk.session import create_local_df


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema: str, *rows) -> list:
        rows = (row if isinstance(row, tuple) else (row,) for row in rows)
        return [
            value
            for (value,) in create_local_df(spark, rows, schema)
            .select(column)
            .collect()
        ]

    return evaluate_column


def test_fire_weather_index_is_clipped_at_zero_and_preserves_nulls(evaluate):
    schema = (
        "temperature DOUBLE, humidity DOUBLE, wind_speed DOUBLE, precipitation DOUBLE"
    )
    rows = (
        (30, 50, 20, 10),
        (-5, 50, 1, 0),
        (30, 100, 1, 0),
        (-30, 150, 0, 0),
        (30, 50, 1, None),
    )
    actual = evaluate(weather.fire_weather_index(), schema, *rows)
    assert actual == [pytest.approx(1 / math.e), 0, 0, 0.5, None]


def test_clip_preserves_nulls(evaluate):
    assert evaluate(numeric.clip("x", 0, 5), "x DOUBLE", -1, 2, 9, None) == [
        0,
        2,
        5,
        None,
    ]


def test_scaling_constant_returns_zero_with_padding_and_null_without(evaluate):
    assert evaluate(numeric.scaled("x", "x", "x"), "x LONG", 4) == [0]
    assert evaluate(numeric.scaled("x", "x", "x", padding=0), "x LONG", 4) == [None]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9])
def test_bucketize_counts_boundaries_at_or_below_value(evaluate, size):
    boundaries = list(range(size))
    values = [n / 2 for n in range(-2, 20)]
    actual = evaluate(numeric.bucketize("x", boundaries), "x DOUBLE", *values, None)
    assert actual == [
        *(sum(boundary <= value for boundary in boundaries) for value in values),
        None,
    ]


def test_bucketize_is_exact_for_integers_beyond_double_precision(evaluate):
    actual = evaluate(numeric.bucketize("x", [2**60 + 1]), "x BIGINT", 2**60, 2**60 + 1)
    assert actual == [0, 1]


def test_nearest_date_prefers_later_on_ties_and_clamps_to_range(evaluate):
    calendar = Calendar(tuple(dt.date(2020, 1, day) for day in (3, 4, 8, 11)))
    requested_dates = [dt.date(2020, 1, day) for day in range(1, 14)]
    expected = [
        dt.date(2020, 1, day) for day in (3, 3, 3, 4, 4, 8, 8, 8, 8, 11, 11, 11, 11)
    ]
    assert [calendar.nearest(day) for day in requested_dates] == expected
    assert evaluate(calendar.nearest_column("d"), "d DATE", *requested_dates, None) == [
        *expected,
        None,
    ]
    assert evaluate(Calendar(()).nearest_column("d"), "d DATE", requested_dates[0]) == [
        None
    ]


@given(st.sets(st.dates(dt.date(2020, 1, 1), dt.date(2020, 3, 1))))
def test_contiguous_ranges_cover_exactly_the_input_dates(days):
    date_ranges = dates.get_contiguous_date_ranges(days)
    assert [
        day for date_range in date_ranges for day in dates.days_between(*date_range)
    ] == sorted(days)


def test_simplified_date_filter_matches_all_requested_dates(evaluate):
    period = dates.days_between(dt.date(2020, 1, 1), dt.date(2021, 12, 31))
    requested_dates = period[:200:2] + period[600::3]
    matches_filter = dict(
        zip(
            period,
            evaluate(
                dates.build_date_range_filter("d", requested_dates), "d DATE", *period
            ),
        )
    )
    assert all(matches_filter[day] for day in requested_dates)
    assert not any(matches_filter[day] for day in period[200:600])


def test_normalize_municipality_id(evaluate):
    raw_ids = [
        "mun_7 ",
        "MUN_0007",
        "MUN_000",
        "MUN_" + "9" * 30,
        "MUN_",
        "\tMUN_1",
        "x",
        None,
    ]
    expected = [
        "MUN_007",
        "MUN_007",
        "MUN_000",
        "MUN_" + "9" * 30,
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate(text.normalize_municipality_id("id"), "id STRING", *raw_ids)
        == expected
    )


def test_report_formats(evaluate):
    assert evaluate(text.format_thousands("n", "€"), "n LONG", 18200, None) == [
        "€18,200",
        None,
    ]
    assert evaluate(text.format_decimal("x", 2), "x DOUBLE", 1234.5, 0.004) == [
        "1234.50",
        "0.00",
    ]
    assert evaluate(
        text.format_scenario_label("t", "h"), "t INT, h INT", (0, 0), (0, -5), (2, 0)
    ) == [
        "baseline (no climate offset)",
        "+0 °C  /  -5 % humidity",
        "+2 °C  /  +0 % humidity",
    ]


def test_text_literal_escapes_quotes_and_backslashes(evaluate):
    assert evaluate(expr(sql.text_literal("it's \\n")), "x INT", 1) == ["it's \\n"]


def test_area_and_centroid_are_precise_for_tiny_polygon_far_from_origin(evaluate):
    west, south, side = 170.0, 80.0, 2.0**-24
    east, north = west + side, south + side
    ring = [[west, south], [west, north], [east, north], [east, south], [west, south]]
    geometry = f'{{"type": "Polygon", "coordinates": [{ring}]}}'
    (shape,) = evaluate(parse_shape("g"), "g STRING", geometry)
    (actual,) = evaluate(
        area_and_centroid("s"), "s ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>", shape
    )
    assert actual == pytest.approx(
        (side**2, west + side / 2, south + side / 2), rel=1e-14, abs=0
    )


def test_uniform_samples_with_different_salts_are_independent(spark):
    buckets = (floor(10 * uniform("id", 42, salt)) for salt in ("lat", "lon"))
    counts = [
        row["count"] for row in spark.range(50_000).groupBy(*buckets).count().collect()
    ]
    assert len(counts) == 100
    assert sum((n - 500) ** 2 / 500 for n in counts) < 150


def test_sample_categorical_respects_weights(evaluate):
    category = sample_categorical(col("u"), {"a": 1, "b": 2, "c": 1})
    assert evaluate(category, "u DOUBLE", 0, 0.249, 0.25, 0.749, 0.75, 0.999) == list(
        "aabbcc"
    )
