"""Near-duplicate detection using BagMinHash, LSH banding, verification and connected components.

Two documents are connected by an edge if they share a band and the exact weighted Jaccard
similarity of their shingle multisets meets the threshold. Duplicate classes are the connected
components of this graph. No bucket is capped or expanded into all of its pairs:

1. Documents with identical multisets are deduplicated into one node.
2. Each bucket member is compared with the bucket's most central member, the pivot. This alone
   connects most near-duplicate groups, regardless of size.
3. Comparisons between connected members are skipped. Members with too many exclusive shingles to
   meet the threshold, such as documents that share only boilerplate, are pruned.
4. The remaining members are compared in tiles of bounded size, which emit no redundant edges.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, nvl, struct

from gridrisk.llm.bagminhash import Bags, compute_band_hashes
from gridrisk.llm.components import find_component_roots
from gridrisk.llm.documents import document_key, mark_canonical_documents
from gridrisk.llm.scratch import ScratchSpace, stored
from gridrisk.llm.sieve import split_by_key_filter
from gridrisk.llm.words import make_text_udf
from gridrisk.operators.joins import lookup

# Fixed cost per document, added to its shingle count to bound the number of rows in a tile.
NODE_OVERHEAD_SHINGLES = 500
MAX_COLUMNS_PER_BATCH = 4096


def _minhash_signature(
    spark: SparkSession, width: int, bands: int, rows: int
) -> Column:
    def compute_signatures(texts: pa.StringArray) -> pa.StructArray:
        bags = Bags.of_shingles(texts, width)
        buckets = compute_band_hashes(bags.signatures(bands * rows), bands)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * bands, buckets.ravel()
        )
        columns = [pa.array(bags.digests()), bags.totals(), buckets]
        return pa.StructArray.from_arrays(columns, ["bag", "weight", "buckets"])

    schema = "bag BINARY, weight BIGINT, buckets ARRAY<BIGINT>"
    return make_text_udf(spark, lambda: compute_signatures, schema)("text")


def _shingle_hashes(spark: SparkSession, width: int) -> Column:
    def hash_shingles(texts: pa.StringArray) -> pa.ListArray:
        return Bags.of_shingles(texts, width).as_sets()

    return make_text_udf(spark, lambda: hash_shingles, "ARRAY<BIGINT>")("text")


def overlaps(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets at ``left`` and ``right``."""
    element_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared_id = np.bincount(element_ids) > 1
    shared_mask = is_shared_id[element_ids]
    row_idx = np.repeat(np.arange(len(sets)), np.diff(sets.offsets))[shared_mask]
    col_idx = (np.cumsum(is_shared_id) - 1)[element_ids[shared_mask]]
    sizes = np.zeros((len(left), len(right)))
    for start in range(0, n_columns := is_shared_id.sum(), MAX_COLUMNS_PER_BATCH):
        in_batch = (col_idx >= start) & (col_idx < start + MAX_COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(MAX_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        sizes += incidence[left] @ incidence[right].T
    return sizes


def _verify_candidate_pairs(
    places: DataFrame, units: DataFrame, threshold: float
) -> DataFrame:
    """Compare each tile's left and right members, emitting one edge per merge of two labels."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        sets = tile["units"].combine_chunks()
        weights = pc.list_value_length(sets).to_numpy()
        intersections = overlaps(sets, left, right)
        is_similar = (
            intersections / (weights[left, None] - intersections + weights[right])
            >= threshold
        )
        labels = tile["label"].to_numpy().copy()
        centrality = tile["pull"].to_numpy()
        edges = []
        for row in np.flatnonzero(is_similar.any(axis=1)):
            left_label = labels[left[row]]
            if len(
                matched_labels := np.setdiff1d(
                    labels[right[is_similar[row]]], left_label
                )
            ):
                edges += [
                    (label, left_label, centrality[left[row]])
                    for label in matched_labels
                ]
                labels[np.isin(labels, matched_labels)] = left_label
        columns = np.array(edges, np.int64).reshape(-1, 3).T
        return pa.table(list(columns), names=["node", "parent", "pull"])

    tiles = lookup(places.distinct(), units, ["node"], ["tile"], "inner").groupBy(
        "tile"
    )
    return tiles.applyInArrow(verify_tile, "node BIGINT, parent BIGINT, pull BIGINT")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and shared bucket.

    ``pull`` measures the node's centrality as the total size of its shared buckets.
    """
    members = nodes.filter("weight > 0").selectExpr(
        "node", "weight", "explode(buckets) AS bucket"
    )
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    members = lookup(members, bucket_sizes, ["bucket"], ["node"], "inner")
    return members.withColumn(
        "pull", F.sum("count").over(Window.partitionBy("node"))
    ).drop("count")


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot`` to its members, dropping the pivot's own row."""
    pivots = members.groupBy("bucket").agg(
        F.max(struct("pull", "node", "weight")).alias("pivot")
    )
    return lookup(members, pivots, ["bucket"], ["node"], "inner").filter(
        "node != pivot.node"
    )


def _build_pivot_tiles(
    members: DataFrame, threshold: float, tile_capacity: int
) -> DataFrame:
    """Build tiles with a pivot on the left and a subset of its buckets' members on the right."""
    n_tiles_expr = f"ceil(pivot.pull / {tile_capacity} * (pivot.weight + {NODE_OVERHEAD_SHINGLES}))"
    size_filter = (
        f"least(weight, pivot.weight) / greatest(weight, pivot.weight) >= {threshold}D"
    )
    return members.filter(size_filter).selectExpr(
        f"xxhash64(pivot.node, pmod(xxhash64(node), {n_tiles_expr})) AS tile",
        "pivot.pull",
        """inline(array(
            struct(pivot.node AS node, pivot.node AS label, true AS left, false AS right),
            struct(node, node AS label, false AS left, true AS right)))""",
    )


def _filter_multi_label_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets with more than one label, and add per-bucket statistics."""
    members = members.select("bucket", "node", "weight", "label")
    label_stats = members.groupBy("bucket", "label").agg(
        expr(f"sum(weight + {NODE_OVERHEAD_SHINGLES}) AS load"),
        expr("min(weight) AS lightest"),
        expr("bit_xor(xxhash64(node)) AS members"),
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        expr("max(struct(load, label)) AS majority"),
        expr("sum(load) AS load"),
        expr("min(lightest) AS lightest"),
        expr("bit_xor(members) AS members"),
    )
    return lookup(
        members,
        bucket_stats.filter("load > majority.load"),
        ["bucket"],
        ["node"],
        "inner",
    )


def _prune_by_overlap_bound(
    members: DataFrame, units: DataFrame, threshold: float
) -> DataFrame:
    """Keep members whose similarity upper bound meets the threshold.

    The bound assumes that a single other node contains all of the member's non-exclusive shingles.
    """
    exclusive_counts = (
        units.join(members, "node", "semi")
        .selectExpr("node", "explode(units) AS unit")
        .groupBy("unit")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    max_overlap = "(weight - nvl(private, 0))"
    max_similarity = f"{max_overlap} / (weight + greatest(lightest - {max_overlap}, 0))"
    return members.join(exclusive_counts, "node", "left").filter(
        f"{max_similarity} >= {threshold}D"
    )


def _build_bucket_tiles(members: DataFrame, tile_capacity: int) -> DataFrame:
    """Build tiles covering all pairs in a bucket, except those where both have the majority label.

    Minority blocks are numbered first and paired with every later block. Each is also compared with
    itself, in the tile it shares with the first majority block. Buckets with identical members
    share their tiles.
    """
    blocks = members.selectExpr(
        "members",
        "node",
        "label",
        f"ceil((load - majority.load) / {tile_capacity}) AS minor",
        f"ceil(majority.load / {tile_capacity}) AS major",
        """IF(label = majority.label,
              minor + pmod(xxhash64(node), major), pmod(xxhash64(node), minor)) AS block""",
    )
    other_blocks_expr = (
        "explode(sequence(0L, IF(block < minor, minor + major, minor) - 1)) AS other"
    )
    return (
        blocks.selectExpr("*", other_blocks_expr)
        .filter("other != block")
        .selectExpr(
            "xxhash64(members, least(block, other), greatest(block, other)) AS tile",
            "0L AS pull",
            "node",
            "label",
            "block < other AS left",
            "block > other OR other = minor AS right",
        )
    )


def _find_verified_edges(
    docs: DataFrame, nodes: DataFrame, width: int, threshold: float, tile_capacity: int
) -> DataFrame:
    """Return a subset of the verified edges that yields the same connected components."""
    with ScratchSpace() as scratch:
        members = scratch.table(_find_shared_buckets(nodes))
        candidates = scratch.table(
            nodes.join(members, "node", "semi").select("node", "document")
        )
        texts, _ = split_by_key_filter(
            docs.select(document_key().alias("document"), "text"),
            candidates,
            "document",
        )
        texts = texts.dropDuplicates(["document"])
        shingle_col = _shingle_hashes(docs.sparkSession, width).alias("units")
        shingle_sets = scratch.table(
            texts.join(candidates, "document").select("node", shingle_col)
        )
        verify_pairs = partial(
            _verify_candidate_pairs, units=shingle_sets, threshold=threshold
        )

        members = scratch.table(_with_pivots(members))
        pivot_edges = scratch.table(
            verify_pairs(_build_pivot_tiles(members, threshold, tile_capacity))
        )
        labels = pivot_edges.groupBy("node").agg(
            expr("max(struct(pull, parent)).parent AS label")
        )
        members = members.join(labels, "node", "left").withColumn(
            "label", nvl("label", "node")
        )
        members = scratch.table(_filter_multi_label_buckets(members))
        members = scratch.table(
            _prune_by_overlap_bound(members, shingle_sets, threshold)
        )
        bucket_tiles = scratch.table(
            _build_bucket_tiles(_filter_multi_label_buckets(members), tile_capacity)
        )
        return stored(pivot_edges.union(verify_pairs(bucket_tiles)))


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    rows: int = 6,
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Group documents into near-duplicate classes and mark one document per class as kept.

    Returns ``doc_id``, ``class_id``, ``class_size``, ``kept`` and the ``document`` key for each
    document. A class's id is its smallest document id (nulls last), and that document is kept. With
    the defaults, a pair at the threshold shares a band with probability above 0.9999, and more
    similar pairs are more likely still. ``tile_shingles`` is the capacity of each side of a tile
    and does not affect the result.

    Case and whitespace are normalized. A text shorter than a shingle counts as one shingle, and all
    null and blank texts form one class. Rows with the same id and text count as one document.
    """
    with ScratchSpace() as scratch:
        signature = _minhash_signature(docs.sparkSession, shingle_words, bands, rows)
        signatures = docs.select(
            document_key().alias("document"), signature.alias("signature")
        )
        signatures = scratch.table(signatures.select("document", "signature.*"))
        first_doc = expr("min(struct(document, weight, buckets)) AS first")
        representatives = signatures.groupBy("bag").agg(first_doc)
        nodes = scratch.table(
            representatives.selectExpr(
                "bag", "first.*", "monotonically_increasing_id() AS node"
            )
        )
        edges = _find_verified_edges(
            docs, nodes, shingle_words, threshold, tile_shingles
        )
        classes = nodes.join(find_component_roots(edges, scratch), "node", "left")
        classes = classes.selectExpr("bag", "nvl(root, node) AS root")
        members = signatures.select("document", "bag").distinct()
        members = lookup(
            members, classes, ["bag"], ["document"], "inner", like=signatures
        )
        members = scratch.table(members.drop("bag"))
        return stored(
            mark_canonical_documents(members, ["root"]).selectExpr(
                "document.doc_id",
                "keep_id class_id",
                "group_size class_size",
                "kept",
                "document",
            )
        )
