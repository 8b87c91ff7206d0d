"""Test retained and peak Spark driver memory in the corpus jobs."""

import os
from pathlib import Path

from pyspark.ml.classification import GBTClassifier

from gridrisk.llm.personal_data import train_detector
from gridrisk.llm.private_examples import generate_synthetic_examples
from gridrisk.llm.scratch import stored

BLOCK, BLOCKS = 120_000, 4000


def test_storing_table_releases_freed_native_memory(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    statm_path = Path(
        f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/statm"
    )
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    df = spark.range(1, numPartitions=1)
    stored(df)
    blocks = [allocate(BLOCK) for _ in range(BLOCKS)]
    for block in blocks:
        fill(block, 1, BLOCK)
    # Retain scattered blocks so the allocator cannot shrink the heap on its own.
    retained_blocks = blocks[::50]
    for block in set(blocks) - set(retained_blocks):
        free(block)
    rss_pages_before = int(statm_path.read_text().split()[1])
    stored(df)
    rss_pages_after = int(statm_path.read_text().split()[1])
    for block in retained_blocks:
        free(block)
    assert (rss_pages_before - rss_pages_after) * os.sysconf(
        "SC_PAGE_SIZE"
    ) > BLOCK * BLOCKS / 2


def test_detector_fits_models_sequentially(spark, monkeypatch):
    original_fit, events = GBTClassifier.fit, []

    def spy_fit(classifier, df):
        events.append("began")
        model = original_fit(classifier, df)
        events.append("ended")
        return model

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    train_detector(generate_synthetic_examples(spark, per_template=2), trees=1, depth=2)
    assert events == ["began", "ended"] * 2
