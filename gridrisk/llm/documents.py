"""Corpus table readers, the document key and shared deduplication helpers."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, count, lit, struct, xxhash64

from gridrisk.llm.scratch import stored
from gridrisk.llm.sieve import split_by_key_filter
from gridrisk.operators.joins import lookup
from gridrisk.sources import files

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, "documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, "labels.parquet"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``.

    The file is read where the job is submitted and shipped to the executors from there.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return the join key that identifies a document, even when ids are null or duplicated.

    Rows with the same id and text count as one document. Keys are never null and sort by id.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("version"))


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``document`` marked ``kept`` in ``decisions``.

    Apart from dropped and duplicate rows, few rows are shuffled.
    """
    key = document_key().alias("document")
    key_counts = (
        docs.groupBy(key)
        .count()
        .join(decisions.select("document", "kept"), "document", "left")
    )
    flagged_keys = stored(key_counts.filter("count > 1 OR kept IS NOT TRUE"))
    candidates_df, passthrough_df = split_by_key_filter(
        docs.select(key, struct("*").alias("row")), flagged_keys, "document"
    )
    deduped_df = candidates_df.groupBy("document").agg(any_value("row").alias("row"))
    retained_df = deduped_df.join(
        flagged_keys.filter("kept IS NOT TRUE"), "document", "anti"
    )
    return passthrough_df.union(retained_df).select("row.*")


def mark_canonical_documents(
    members: DataFrame, group_cols: list[str], *order_by: Column
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the first by ``order_by``, then id."""
    sort_key = struct(*order_by, col("document.doc_id").isNull(), "document")
    groups = members.groupBy(*group_cols).agg(
        F.min(sort_key)["document"].alias("keeper"), count("*").alias("group_size")
    )
    return lookup(members, groups, group_cols, ["document"], "inner").selectExpr(
        *members.columns,
        "keeper.doc_id AS keep_id",
        "group_size",
        "keeper = document AS kept"
    )
