"""Corpus pipeline that turns raw documents into packed training windows.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve their input columns. Null text is treated as empty and a null id
is treated as a regular id. Empty input produces empty output.

Run ``python corpus_pipeline.py build_corpus DATA_DIR --out-dir FOLDER`` for a resumable job.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from gridrisk import cli
from gridrisk.llm.documents import (
    filter_kept_documents,
    read_documents,
    resolve_tokenizer_path,
)
from gridrisk.llm.exact_duplicates import find_exact_duplicates
from gridrisk.llm.mixture import assemble_windows, pack_mixture
from gridrisk.llm.near_duplicates import find_near_duplicates
from gridrisk.llm.personal_data import train_corpus_detector, redact_personal_data
from gridrisk.llm.queries import BYTE_PAIR_FILE, WINDOW_SEPARATOR_ID, toxicity_model
from gridrisk.llm.scratch import ScratchSpace, releasing_shuffles, stored
from gridrisk.llm.toxicity import filter_non_toxic
from gridrisk.progress import Progress
from gridrisk.session import create_local_df
from gridrisk.sources.outputs import Table
from gridrisk.workspace import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents in ``sf_dir``.

    The labels refer to ids in ``sf_dir``, so ``docs`` can be any batch, labelled or not. Each row
    is scored independently, including duplicates. Rows scoring exactly the threshold are dropped.
    """
    return filter_non_toxic(docs, toxicity_model(spark, sf_dir))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and then the smallest id."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return filter_kept_documents(docs, find_near_duplicates(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, keeping all rows.

    The detector is trained on a bounded sample of the input rows.
    """
    redacted_df = redact_personal_data(docs, train_corpus_detector(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token windows matching the source mix, one row per window."""
    return assemble_windows(
        pack_mixture(docs, resolve_tokenizer_path(BYTE_PAIR_FILE), WINDOW_SEPARATOR_ID)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def build_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and pack a corpus, save each stage's table, and report input and output row counts.

    Rerunning with the same directories skips completed stages, so an interrupted job loses at
    most one stage. Changes to the documents are not detected; use a new ``out_dir`` in that case.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    progress = Progress(spark, out_dir, "corpus", source=data_dir)

    def write_stage(stage: Callable, docs: DataFrame, table: Table) -> list[int]:
        with releasing_shuffles(spark):
            table.write(stage(spark, docs, data_dir))
        return [docs.count(), table.read().count()]

    docs, report_rows = read_documents(spark, data_dir), []
    for name, stage in STAGES:
        table = Table(spark, out_dir, name)
        row_counts = progress.run(name, partial(write_stage, stage, docs, table))
        report_rows.append((name, *row_counts, table.folder))
        docs = table.read()
    schema = "stage STRING, rows_in BIGINT, rows_out BIGINT, folder STRING"
    return create_local_df(spark, report_rows, schema)


if __name__ == "__main__":
    about = "From raw documents to packed training windows."
    cli.main(
        parser=cli.build_parser(
            {"build_corpus": build_corpus}, "corpus_pipeline.py", about
        )
    )
