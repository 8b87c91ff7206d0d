"""Compute normals and trailing means over a full cube with a single compressed shuffle.

A shuffled row is several times the size of its reading and must be sorted on the reduce side. To
avoid this, each task groups its readings by node bucket and emits one compressed block per bucket.
A node's full history is then co-located in one bucket, where its latest readings, normals and
windows are computed together. A node has at most one latest reading per calendar day, and readings
are deduplicated both before and after the shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gridrisk.domain import ANOMALY_COLUMNS, VARIABLES
from gridrisk.operators.cube import Cube
from gridrisk.operators.grid import Grid

# Approximate number of readings a task holds in memory, on either side of the shuffle.
READINGS_AT_ONCE = 1_000_000

# These fields change little between consecutive readings, so they are delta-encoded.
_KEYS = ("node", "day", "version")


class NodeSeries:
    """A cube's readings packed into compressed ``blocks``, keyed by node hash ``bucket``."""

    def __init__(self, cube: Cube, grid: Grid):
        self.buckets = max(
            math.ceil(grid.size * len(cube.calendar.days) / READINGS_AT_ONCE), 1
        )
        readings = cube.versions.filter("node_id IS NOT NULL AND date IS NOT NULL")
        dtypes = {
            v: "f4" if dict(readings.dtypes)[v] == "float" else "f8" for v in VARIABLES
        }
        self._layout = np.dtype(
            [("node", "i8"), ("day", "i4"), ("version", "i8"), *dtypes.items()]
        )
        projected = readings.select(
            self._bucket(),
            expr("bigint(node_id) AS node"),
            expr("unix_date(date) AS day"),
            expr(f"coalesce(bigint(reading_id), {-(2**63)}L) AS version"),
            *VARIABLES,
        )
        pack = partial(_iter_blocks, layout=self._layout)
        self.blocks = projected.mapInArrow(
            pack, "bucket INT, size INT, order STRING, block BINARY"
        )

    def monthly_normals(self) -> DataFrame:
        """Compute monthly normals per node; equivalent to ``cube.monthly_normals``."""
        layout = self._layout

        def compute_bucket_normals(blocks: pa.Table) -> pa.Table:
            nodes, node_idx, readings = _load_bucket_series(blocks, layout)
            group_ids = _node_month_group_ids(node_idx, readings["day"])
            counts = np.bincount(group_ids)
            nonempty = np.flatnonzero(counts)
            means = {
                v: _nan_to_null(
                    _grouped_nanmean(group_ids, readings[v], len(counts))[nonempty]
                )
                for v in VARIABLES
            }
            month = (nonempty % 12 + 1).astype(np.int32)
            keys = {
                "node_id": nodes[nonempty // 12],
                "month": month,
                "days": counts[nonempty],
            }
            return pa.table(keys | means)

        schema = (
            f"node_id BIGINT, month INT, days BIGINT, {_double_columns_ddl(VARIABLES)}"
        )
        return self.blocks.groupBy("bucket").applyInArrow(
            compute_bucket_normals, schema
        )

    def weather(self, requests: DataFrame, window: int, anomalies: bool) -> DataFrame:
        """Add daily values and trailing means as of day ``last`` to requests with a ``node_id``.

        ``anomalies`` adds the differences from the normal for the month of ``date``. A node's
        requests must fit in one task, which holds when there is one per distinct date.
        """
        layout = self._layout
        mean_cols = [f"{v}_{window}d" for v in VARIABLES]

        def compute_bucket_weather(batch: pa.Table, blocks: pa.Table) -> pa.Table:
            nodes, node_idx, readings = _load_bucket_series(blocks, layout)
            request_node_idx = _lookup_indices(nodes, batch["node_id"].to_numpy())
            last, date = (batch[name].to_numpy() for name in ("_last", "_date"))
            reading_keys = (node_idx << 32) + readings["day"]
            lag_indices = [
                _lookup_indices(reading_keys, (request_node_idx << 32) + last - lag)
                for lag in range(window)
            ]
            group_ids = _node_month_group_ids(node_idx, readings["day"])
            request_group_ids = _node_month_group_ids(request_node_idx, date)
            request_idx = np.tile(np.arange(len(batch)), window)
            results = {}
            for name, mean_col, anomaly_col in zip(
                VARIABLES, mean_cols, ANOMALY_COLUMNS
            ):
                # Append a NaN sentinel for index -1, which marks a missing node or day.
                values = np.append(readings[name].astype(float), np.nan)
                results[name] = values[lag_indices[0]]
                results[mean_col] = _grouped_nanmean(
                    request_idx, values[np.concatenate(lag_indices[::-1])], len(batch)
                )
                if anomalies:
                    normals = _grouped_nanmean(
                        group_ids, values[:-1], 12 * (len(nodes) + 1)
                    )
                    results[anomaly_col] = results[name] - normals[request_group_ids]
            passthrough = {name: batch[name] for name in input_cols}
            return pa.table(
                passthrough | {name: _nan_to_null(results[name]) for name in added_cols}
            )

        input_cols = requests.columns
        added_cols = [*VARIABLES, *mean_cols, *(ANOMALY_COLUMNS if anomalies else ())]
        epoch_days = (
            expr(f"coalesce(unix_date({name}), 0) AS _{name}")
            for name in ("last", "date")
        )
        bucketed_requests = requests.filter("node_id IS NOT NULL").select(
            "*", *epoch_days, self._bucket()
        )
        schema = (
            f"{requests.schema.toNullable().toDDL()}, {_double_columns_ddl(added_cols)}"
        )
        cogrouped = bucketed_requests.groupBy("bucket").cogroup(
            self.blocks.groupBy("bucket")
        )
        return cogrouped.applyInArrow(compute_bucket_weather, schema)

    def _bucket(self) -> Column:
        return expr(f"int(pmod(xxhash64(bigint(node_id)), {self.buckets})) AS bucket")


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} DOUBLE" for name in names)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], layout: np.dtype
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= READINGS_AT_ONCE:
            yield _pack_blocks(pa.Table.from_batches(buffer), layout)
            buffer, num_rows = [], 0
    if num_rows:
        yield _pack_blocks(pa.Table.from_batches(buffer), layout)


def _pack_blocks(rows: pa.Table, layout: np.dtype) -> pa.RecordBatch:
    """Pack the latest readings into one compressed block per bucket, sorted by node and day."""
    readings = np.empty(len(rows), layout)
    for name in layout.names:
        readings[name] = rows[name].to_numpy()
    bucket = rows["bucket"].to_numpy()
    indices = _latest_version_indices(readings)
    indices = indices[np.argsort(bucket[indices], kind="stable")]
    buckets, starts, sizes = np.unique(
        bucket[indices], return_index=True, return_counts=True
    )
    orders, blocks = zip(
        *(
            _compress_readings(readings.take(idx))
            for idx in np.split(indices, starts[1:])
        )
    )
    columns = {
        "bucket": buckets,
        "size": sizes.astype(np.int32),
        "order": orders,
        "block": blocks,
    }
    return pa.record_batch(columns)


def _compress_readings(readings: np.ndarray) -> tuple[str, bytes]:
    """Compress readings in columnar form and return the ``(order, block)`` with the fewest bytes.

    Rounded values repeat, so they compress best with each value's bytes contiguous ("C"), especially
    in the short blocks of a large grid. Other values compress best byte-shuffled ("F").
    """
    columns = []
    for name in readings.dtype.names:
        values = readings[name].copy()
        if name in _KEYS:
            values[1:] = np.diff(values)
        columns.append(values.view(np.uint8).reshape(len(values), -1))
    serialized = {
        order: b"".join(column.tobytes(order) for column in columns) for order in "CF"
    }
    blocks = (
        (order, pa.compress(data, "zstd", asbytes=True))
        for order, data in serialized.items()
    )
    return min(blocks, key=lambda candidate: len(candidate[1]))


def _decompress_readings(
    size: int, order: str, block: bytes, layout: np.dtype
) -> np.ndarray:
    """Losslessly decode a block produced by ``_compress_readings``."""
    data = np.frombuffer(pa.decompress(block, size * layout.itemsize, "zstd"), np.uint8)
    readings = np.empty(size, layout)
    for name, (dtype, offset) in layout.fields.items():
        column = data[size * offset : size * (offset + dtype.itemsize)].reshape(
            size, -1, order=order
        )
        values = column.ravel().view(dtype)
        readings[name] = values.cumsum(dtype=dtype) if name in _KEYS else values
    return readings


def _load_bucket_series(
    blocks: pa.Table, layout: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's node ids, each reading's node index, and the sorted latest readings."""
    block_rows = zip(*(blocks[name].to_pylist() for name in ("size", "order", "block")))
    readings = np.concatenate(
        [np.empty(0, layout), *(_decompress_readings(*b, layout) for b in block_rows)]
    )
    readings = readings.take(_latest_version_indices(readings))
    nodes = np.unique(readings["node"])
    return nodes, nodes.searchsorted(readings["node"]), readings


def _latest_version_indices(readings: np.ndarray) -> np.ndarray:
    """Return the index of the highest version for each node and day, sorted by node and day."""
    encoded_nodes = pa.array(readings["node"]).dictionary_encode()
    rank = (
        encoded_nodes.dictionary.to_numpy()
        .argsort()
        .argsort()[encoded_nodes.indices.to_numpy()]
    )
    key = (rank << 32) + readings["day"]
    order = key.argsort()
    is_group_start = np.diff(key[order], prepend=-(2**62)) != 0
    version = readings["version"][order]
    starts = np.flatnonzero(is_group_start)
    max_version = np.maximum.reduceat(version, starts)[np.cumsum(is_group_start) - 1]
    return np.maximum.reduceat(np.where(version == max_version, order, -1), starts)


def _lookup_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in the ascending ``sorted_values``, or -1 if it is not found."""
    indices = sorted_values.searchsorted(values)
    return np.where(sorted_values.searchsorted(values, "right") > indices, indices, -1)


def _node_month_group_ids(node_idx: np.ndarray, day: np.ndarray) -> np.ndarray:
    """Encode each (node index, calendar month) pair as an integer group id."""
    return 12 * node_idx + day.astype("M8[D]").astype("M8[M]").astype(np.int64) % 12


def _grouped_nanmean(
    group_ids: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the mean of each group's non-NaN values, or NaN if it has none."""
    is_valid = ~np.isnan(values)
    group_ids = group_ids[is_valid]
    sums = np.bincount(group_ids, values[is_valid], size)
    counts = np.bincount(group_ids, minlength=size)
    return np.where(counts > 0, sums / np.maximum(counts, 1), np.nan)


def _nan_to_null(values: np.ndarray) -> pa.Array:
    return pa.array(values, mask=np.isnan(values))
