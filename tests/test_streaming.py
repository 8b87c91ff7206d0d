"""Check that streaming results are independent of batch boundaries, arrival order and restarts."""

import datetime as dt
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from gridrisk.sources.outputs import Table
from gridrisk.streaming import batches, fires, weather
from gridrisk.streaming.batches import is_batch_pending
from tests import awkward
from tests.support import (
    assert_same_table,
    get_files_read,
    collect_sorted,
    run_reference_sql,
    crash_before_commit,
)


@pytest.mark.parametrize(
    ("job", "source", "interrupted"),
    [
        (fires.stream_fire_features, "fire_events", "live_fire_features"),
        (fires.stream_fire_history, "fire_events", "seen_fires"),
        (weather.stream_risk_scores, "climate_readings", "live_risk"),
        (weather.stream_rolling_fwi, "climate_readings", "live_fire_weather"),
        (weather.stream_climate_quality, "climate_readings", "live_feed_quality"),
        (weather.stream_climate_quality, "climate_readings", "seen_readings"),
    ],
)
def test_result_is_unchanged_by_out_of_order_batches_and_crash_recovery(
    spark, awkward_dir, tmp_path, out_dir, job, source, interrupted
):
    data_dir = awkward.write(tmp_path / "data", **{source: None})
    rows = list(awkward.tables()[source])
    random.Random(5).shuffle(rows)
    for part in range(3):
        path = tmp_path / "data" / f"{source}.parquet" / f"{part}.parquet"
        awkward.write_rows(path, source, rows[part::3])

    with crash_before_commit(interrupted, 2), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        job(spark, data_dir, out_dir=out_dir, files_per_batch=1)
    assert Table(spark, out_dir, interrupted).properties["batch"] == 0
    resumed_df = job(spark, data_dir, out_dir=out_dir, files_per_batch=1)
    assert Table(spark, out_dir, interrupted).properties["batch"] == 2
    assert_same_table(resumed_df, run_reference_sql(job.__name__, awkward_dir))
    if job is fires.stream_fire_features:
        assert (
            Table(spark, out_dir, "unlocated_fires").read().count()
            == len(rows) - resumed_df.count()
        )


def test_incremental_run_ingests_only_new_files(spark, awkward_dir, tmp_path, out_dir):
    rows = awkward.tables()["climate_readings"]
    for part, batch_rows in enumerate((rows[5000:], [], rows[:5000])):
        path = tmp_path / "data" / "climate_readings.parquet" / f"{part}.parquet"
        awkward.write_rows(path, "climate_readings", batch_rows)
        counts_df = weather.stream_climate_quality(
            spark, str(tmp_path / "data"), out_dir=out_dir
        )
    assert_same_table(
        counts_df, run_reference_sql("stream_climate_quality", awkward_dir)
    )


def test_files_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, out_dir, monkeypatch
):
    for n in range(20):
        timestamp = dt.datetime(2020, 1, 1) + dt.timedelta(days=3 * n)
        path = tmp_path / "data" / "climate_readings.parquet" / f"{n:02d}.parquet"
        reading = (n, 1, timestamp.date(), *[1.0] * 5, timestamp)
        awkward.write_rows(path, "climate_readings", [reading, reading])
    original_read = Table.read
    original_count = batches.count_with_repeats
    paths = []
    file_counts = []

    def spy_read(table, *partitions):
        df = original_read(table, *partitions)
        paths.extend(get_files_read(df, table.name))
        return df

    def spy_count(*args):
        paths.clear()
        original_count(*args)
        file_counts.append(len(paths))

    monkeypatch.setattr(Table, "read", spy_read)
    monkeypatch.setattr(weather, "count_with_repeats", spy_count)
    data_dir = str(tmp_path / "data")
    actual_df = weather.stream_climate_quality(
        spark, data_dir, out_dir=out_dir, files_per_batch=1
    )
    assert collect_sorted(actual_df["n_rows", "readings"]) == [(2, 1)] * 20
    assert len(file_counts) == 20 and max(file_counts[10:]) <= max(file_counts[:10])


def test_running_stream_ingests_files_as_they_arrive(
    spark, awkward_dir, tmp_path, out_dir
):
    rows = awkward.tables()["climate_readings"]
    source_dir = tmp_path / "climate_readings.parquet"
    source_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            weather.stream_rolling_fwi,
            spark,
            str(tmp_path),
            out_dir=out_dir,
            every="1 second",
        )
        try:
            for batch_id, batch_rows in enumerate((rows[5000:], rows[:5000])):
                awkward.write_rows(tmp_path / "draft", "climate_readings", batch_rows)
                (tmp_path / "draft").rename(source_dir / f"{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while is_batch_pending(
                    Table(spark, out_dir, "live_fire_weather"), batch_id
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_table(
        future.result(), run_reference_sql("stream_rolling_fwi", awkward_dir)
    )
