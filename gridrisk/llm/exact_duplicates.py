"""Exact deduplication by deterministic block naming, using only DataFrame functions.

Texts are split into fixed-size blocks. Sorting groups equal blocks, and the rank of the first
becomes their integer id (the ``name`` column). Adjacent ids are paired and the pairs are assigned
ids in the same way, until each document is reduced to one id (Karp, Miller and Rosenberg, 1972).
Ids are equal only if the contents compared equal; hashes are used only for partitioning.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    struct,
    xxhash64,
)

from gridrisk.llm.documents import document_key, text_or_empty, mark_canonical_documents
from gridrisk.llm.scratch import ScratchSpace, stored
from gridrisk.operators.joins import MIN_HOT_KEY_ROWS
from gridrisk.session import get_shuffle_partitions

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole,
             regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare
      FROM documents)
WINDOW ranked AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id)
"""


def _text_without_whitespace() -> Column:
    return regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "")


def _split_into_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    blocks = regexp_extract_all(
        _text_without_whitespace(), lit(f"(?s).{{1,{block_chars}}}"), 0
    )
    return (
        docs.select(document_key().alias("document"), blocks.alias("blocks"))
        .selectExpr(
            "document", "greatest(size(blocks), 1) AS width", "posexplode_outer(blocks)"
        )
        .selectExpr(
            "document", "width", "nvl(pos, 0) AS position", "nvl(col, '') AS value"
        )
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids into one value. Ids are never negative, so -1 pads an incomplete pair."""
    left, right = (
        expr(f"max(IF(position % 2 = {parity}, name, -1))") for parity in (0, 1)
    )
    pair_keys = (expr("(width + 1) DIV 2 AS width"), expr("position DIV 2 AS position"))
    return ids_df.groupBy("document", *pair_keys).agg(
        struct(left, right).alias("value")
    )


def _assign_value_ids(
    values_df: DataFrame, n_values: int, scratch: ScratchSpace
) -> DataFrame:
    """Replace ``value`` with an integer id, ``name``. ``n_values`` is at least half the row count.

    Hot values are salted across several tasks and get an id in each; only one row per salt is then
    shuffled to reconcile them. Both broadcast tables thus have at most 8 rows per shuffle partition.
    """
    rows_per_salt = max(
        n_values // (2 * get_shuffle_partitions(values_df.sparkSession)) + 1,
        MIN_HOT_KEY_ROWS,
    )
    values_df = values_df.withColumn("route", xxhash64("value"))
    salt_counts = values_df.groupBy("route").agg(
        ceil(count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = salt_counts.filter("salts > 1")
    group_cols = ["route", "salt", "value"]
    local_ids = scratch.table(
        values_df.join(broadcast(hot_keys), "route", "left")
        .withColumn("salt", expr("pmod(xxhash64(document, position), salts)"))
        .repartition("route", "salt")
        .sortWithinPartitions(*group_cols)
        .withColumn("rank", monotonically_increasing_id())
        .withColumn("name", F.min("rank").over(Window.partitionBy(*group_cols)))
        .withColumn("value", expr("IF(salt IS NOT NULL AND rank = name, value, NULL)"))
        .select("document", "width", "position", "name", "value")
    )
    id_mapping = local_ids.filter("value IS NOT NULL").select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("common")
    )
    return local_ids.join(broadcast(id_mapping), "name", "left").selectExpr(
        "document", "width", "position", "coalesce(common, name) AS name"
    )


def find_exact_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """Group exact duplicates and mark the document to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per ``document``,
    the join key for ``filter_kept_documents``.

    Texts are duplicates if they are identical after removing ASCII whitespace; null counts as
    empty. The longest text is kept, with ties broken by smallest id, nulls last. Rows with the same
    id and text count as one document. The digest covers the text without whitespace and is not used
    for matching.
    """
    with ScratchSpace() as scratch:
        texts = docs.select(
            document_key().alias("document"),
            length(text_or_empty()).alias("n_chars"),
            _text_without_whitespace().alias("bare"),
        )
        width_sql = f"greatest(ceil(length(bare) / {block_chars}), 1) AS width"
        doc_stats = scratch.table(
            texts.selectExpr(
                "document", "n_chars", width_sql, "sha2(bare, 256) AS text_sha256"
            )
        )
        n_blocks, max_width = doc_stats.agg(F.sum("width"), F.max("width")).first()

        values_df, completed_dfs = _split_into_blocks(docs, block_chars), []
        for level in range(((max_width or 1) - 1).bit_length() + 1):
            ids_df = _assign_value_ids(values_df, (n_blocks or 0) >> level, scratch)
            completed_df = ids_df.filter("width = 1")
            completed_dfs.append(
                completed_df.selectExpr("document", f"{level} AS level", "name")
            )
            values_df = _pair_adjacent_ids(ids_df.filter("width > 1"))

        content_ids = reduce(DataFrame.union, completed_dfs).dropDuplicates(
            ["document"]
        )
        members = scratch.table(
            content_ids.join(doc_stats.dropDuplicates(["document"]), "document")
        )
        return stored(
            mark_canonical_documents(
                members, ["level", "name"], -col("n_chars")
            ).select(
                "document.doc_id",
                "keep_id",
                "group_size",
                "kept",
                "text_sha256",
                "document",
            )
        )
