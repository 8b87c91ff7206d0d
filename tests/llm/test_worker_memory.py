"""Tests for Python worker memory usage and data copying during packing, using synthetic data."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from gridrisk.llm.mixture import PIECES_SCHEMA, assemble_windows
from gridrisk.llm.words import make_text_udf

BLOCK, BLOCKS = 60_000, 4000


def test_finished_task_releases_freed_memory_to_os(spark):
    def prepare():
        def fragment_heap(texts: pa.StringArray) -> pa.Array:
            blocks = [np.ones(BLOCK, np.uint8) for _ in range(BLOCKS)]
            # Retain some blocks so the allocator cannot trim the heap automatically.
            np.kept_by_test = blocks[::50]
            rss_pages = int(Path("/proc/self/statm").read_text().split()[1])
            return pa.array([[os.getpid(), rss_pages]] * len(texts))

        return fragment_heap

    rss_udf = make_text_udf(spark, prepare, "ARRAY<BIGINT>")
    df = spark.range(1, numPartitions=1).selectExpr("string(id) AS text")
    (((worker_pid, rss_during),),) = df.select(rss_udf("text")).collect()
    rss_after = int(Path(f"/proc/{worker_pid}/statm").read_text().split()[1])
    assert (rss_during - rss_after) * os.sysconf("SC_PAGE_SIZE") > BLOCK * BLOCKS / 2


def test_assemble_windows_concatenates_in_one_step_and_preserves_bytes(spark):
    ids = np.arange(0, 2**32, 2**32 // 2039, dtype="<u4")
    rows = [
        (n, None, 0, 1, 1, 0, n, ids[n].tobytes()) for n in reversed(range(len(ids)))
    ]
    windows = assemble_windows(spark.createDataFrame(rows, PIECES_SCHEMA))
    assert (
        "lambdafunction" not in windows._jdf.queryExecution().optimizedPlan().toString()
    )
    assert windows.first().input_ids == ids.tobytes()


def test_text_udf_batches_are_under_one_megabyte(spark):
    def prepare():
        return lambda texts: pa.array([texts.buffers()[2].size] * len(texts))

    session = spark.newSession()
    df = session.range(2000, numPartitions=1).selectExpr("lpad(id, 5000, 'x') AS text")
    sizes = df.select(make_text_udf(session, prepare, "BIGINT")("text")).collect()
    assert len(sizes) == 2000
    assert max(size for (size,) in sizes) < 2**20
