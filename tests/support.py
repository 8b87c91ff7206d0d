"""Test helpers for DuckDB reference queries, plan inspection, table comparison and crashes."""

from collections.abc import Iterator
from itertools import count
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridrisk.schemas import SOURCE_SCHEMAS
from gridrisk.sources.outputs import VersionedOutput
from gridrisk.statements import build_statement


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_commit(output_name: str, attempt: int = 1):
    """Return a context manager that fails a write after its files are written, before commit."""
    original_commit = VersionedOutput._commit
    attempts = count(1)

    def commit_or_crash(self, **changes):
        if self.name == output_name and next(attempts) == attempt:
            raise SimulatedCrash(f"stopped while writing {output_name}")
        original_commit(self, **changes)

    return patch.object(VersionedOutput, "_commit", commit_or_crash)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(build_statement(name)).to_arrow_table()


def _iter_scans(plan, ancestors: tuple[str, ...] = ()) -> Iterator[tuple]:
    name, children = plan.nodeName(), plan.children()
    child_plans = [children.apply(i) for i in range(children.size())]
    if name == "AdaptiveSparkPlan":
        child_plans = [plan.executedPlan()]
    elif name.endswith("QueryStage"):
        child_plans = [plan.plan()]
    elif name.startswith("Scan parquet"):
        yield plan, ancestors
    for child in child_plans:
        yield from _iter_scans(child, (name, *ancestors))


def collect_scans(df: DataFrame, output_name: str) -> list[tuple]:
    """Execute ``df`` and return each scan of an output with its ancestor names, nearest first."""
    df.collect()
    scans = _iter_scans(df._jdf.queryExecution().executedPlan())
    return [
        (scan, ancestors)
        for scan, ancestors in scans
        if f"/{output_name}/" in "".join(_get_scan_files(scan)[:1])
    ]


def _get_scan_files(scan) -> list[str]:
    partitions = scan.inputRDD().partitions()
    return [
        file.urlEncodedPath() for partition in partitions for file in partition.files()
    ]


def get_files_read(df: DataFrame, output_name: str) -> set[str]:
    """Return the files that ``df`` reads from an output after static and dynamic pruning."""
    return {
        path
        for scan, _ in collect_scans(df, output_name)
        for path in _get_scan_files(scan)
    }


def get_partitions_read(df: DataFrame, output_name: str) -> set[str]:
    """Return the output's partitions that ``df`` reads after pruning, e.g. ``year=2020/month=7``."""
    split_paths = (
        path.rpartition(f"/{output_name}/")[2].split("/")
        for path in get_files_read(df, output_name)
    )
    return {"/".join(segments[1:-1]) for segments in split_paths}


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order for exact comparisons."""
    return sorted(map(tuple, df.collect()), key=repr)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name])


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_column(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_column(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        tolerance = 1e-6 if actual.type == pa.float32() else 1e-9
        np.testing.assert_allclose(actual, expected, tolerance, 1e-10, err_msg=name)
    else:
        np.testing.assert_array_equal(actual.drop_null(), expected.drop_null(), name)
