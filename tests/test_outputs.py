import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridrisk import workspace
from gridrisk.session import create_local_df
from gridrisk.sources.outputs import PARTITION_BY_MONTH, Table
from gridrisk.streaming.batches import compact
from tests.support import get_files_read, get_partitions_read, collect_sorted

JANUARY = dt.date(2020, 1, 5)
OCTOBER = dt.date(2020, 10, 5)
NEXT_YEAR = dt.date(2021, 1, 5)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, "date DATE, n INT")


@pytest.fixture
def table(spark, out_dir, frame):
    df = frame((JANUARY, 1), (OCTOBER, 2), (NEXT_YEAR, 3))
    return Table(spark, out_dir, "counts", layout=PARTITION_BY_MONTH).write(
        df, {"total": "sum(n)"}
    )


def test_read_prunes_partitions_by_year_or_month(table):
    assert table.properties["summary"] == {"total": 6}
    assert collect_sorted(table.read([(2020,)])) == [(JANUARY, 1), (OCTOBER, 2)]
    assert collect_sorted(table.read([(2020, 1)])) == [(JANUARY, 1)]
    assert get_partitions_read(table.read([(2020, 1)]), "counts") == {
        "year=2020/month=1"
    }
    assert table.read([(1999,)]).isEmpty()


def test_replace_partitions_preserves_files_of_other_partitions(
    spark, out_dir, table, frame
):
    untouched_files = get_files_read(table.read([(2020, 10), (2021,)]), "counts")
    table.replace_partitions(frame((JANUARY, 9)))
    reloaded_df = Table(spark, out_dir, "counts").read()
    assert collect_sorted(reloaded_df) == [(JANUARY, 9), (OCTOBER, 2), (NEXT_YEAR, 3)]
    assert len(untouched_files) == 2 and untouched_files < get_files_read(
        reloaded_df, "counts"
    )


def test_spark_prunes_partitions_across_table_versions(table, frame):
    january_df = (
        table.replace_partitions(frame((JANUARY, 9))).scan().filter("month = 1")
    )
    assert collect_sorted(january_df["year", "n"]) == [(2020, 9), (2021, 3)]
    assert get_partitions_read(january_df, "counts") == {
        "year=2020/month=1",
        "year=2021/month=1",
    }


def test_failed_write_preserves_existing_rows(spark, out_dir, table):
    original_rows = collect_sorted(table.read())
    with pytest.raises(Exception, match="made to fail"):
        table.write(
            table.read().selectExpr(
                "date", "IF(n < 3, n, raise_error('made to fail')) n"
            )
        )
    assert collect_sorted(Table(spark, out_dir, "counts").read()) == original_rows


def test_superseded_versions_are_listed_but_not_deleted(table, frame):
    first_version_dir = table.folder
    assert table.write(frame()).read().isEmpty()
    assert table.superseded() == [first_version_dir]
    assert list(Path(first_version_dir).rglob("*.parquet"))


def test_compaction_reduces_file_count_and_preserves_rows_and_properties(table, frame):
    original_df = table.append(frame((JANUARY, 4)), batch=7).read()
    compacted_df = compact(table).read()
    assert (
        collect_sorted(compacted_df) == collect_sorted(original_df)
        and table.properties["batch"] == 7
    )
    assert len(compacted_df.inputFiles()) < len(original_df.inputFiles())


def test_concurrent_writer_cannot_overwrite_commit(spark, out_dir, table, frame):
    Table(spark, out_dir, "counts").append(frame((JANUARY, 4)))
    with pytest.raises(FileExistsError):
        table.append(frame((JANUARY, 5)))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = workspace.materialized(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
