"""Exact Jaccard self-join of shingle sets using parity sketches, followed by connected components.

The join is deterministic, and no bucket is capped or expanded into all of its pairs:

1. Documents with identical sets are deduplicated into one node. Its sketches are split into
   blocks, per size band.
2. A block unique to one node adds to its Hamming distance from every other node. A single count
   over all blocks therefore prunes most nodes, and only the remaining texts are read again.
3. The candidates are joined on their rarest blocks (prefix filtering), using only as many as the
   pigeonhole principle requires.
4. Each bucket is keyed by its pivot, the node with the lowest fraction of exclusive shingles.
   Buckets with the same pivot form a candidate group (``circle``), so two long texts are compared
   once rather than once per block.
5. A task filters the pairs in a group by Hamming distance and then verifies them. A large group is
   split into tiles that each contain the pivot, which usually connects them all. Only nodes that
   remain disconnected are compared across tiles.

The cost is quadratic in a group's size only when many nodes fall just below the threshold despite
having almost no exclusive shingles.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id, nvl

from gridrisk.llm.components import find_component_roots
from gridrisk.llm.documents import document_key
from gridrisk.llm.parity import PigeonholeScheme, Sets
from gridrisk.llm.scratch import ScratchSpace, stored
from gridrisk.llm.sieve import split_by_key_filter, anti_join
from gridrisk.llm.words import make_text_udf
from gridrisk.operators.joins import lookup

# Fixed cost per node, added to its shingle count to bound the number of rows in a tile.
NODE_OVERHEAD = 500

_SKETCHES_SCHEMA = "sketches ARRAY<STRUCT<slack: BIGINT, blocks: ARRAY<BIGINT>>>"
_LOAD_SQL = f"sum(size + {NODE_OVERHEAD})"


@dataclass(frozen=True)
class _SimilarityJoin:
    holes: PigeonholeScheme
    shingle_words: int
    room: int

    def sketched(self, texts: DataFrame) -> DataFrame:
        """Return one sketch ``entry`` per ``row`` and band; ``home`` flags a row's first entry."""
        scheme, width = self.holes, self.shingle_words

        def compute_sketches(batch: pa.StringArray) -> pa.StructArray:
            sets = Sets.of_shingles(batch, width)
            columns = [sets.digests(), sets.sizes, scheme.sketches(sets)]
            return pa.StructArray.from_arrays(columns, ["digest", "size", "sketches"])

        schema = f"digest BINARY, size BIGINT, {_SKETCHES_SCHEMA}"
        sketch_col = make_text_udf(
            texts.sparkSession, lambda: compute_sketches, schema
        )("text")
        base_cols = ["row", "document", "digest", "size"]
        return (
            texts.select("document", sketch_col.alias("found"))
            .selectExpr("monotonically_increasing_id() AS row", "document", "found.*")
            .selectExpr(*base_cols, "posexplode_outer(sketches) AS (nth, sketch)")
            .selectExpr(*base_cols, "nvl(nth, 0) = 0 AS home", "sketch.*")
            .withColumn("entry", monotonically_increasing_id())
        )

    def shingled(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Compute ``shingles`` and ``sketches`` for the given nodes.

        Texts are prefiltered by key, so almost none of the other texts are shuffled.
        """
        scheme, width = self.holes, self.shingle_words

        def compute_shingles(batch: pa.StringArray) -> pa.StructArray:
            sets = Sets.of_shingles(batch, width)
            columns = [sets.sizes, sets.as_lists(), scheme.sketches(sets)]
            return pa.StructArray.from_arrays(columns, ["size", "shingles", "sketches"])

        schema = f"size BIGINT, shingles ARRAY<BIGINT>, {_SKETCHES_SCHEMA}"
        shingle_col = make_text_udf(
            texts.sparkSession, lambda: compute_shingles, schema
        )("text")
        prefiltered, _ = split_by_key_filter(texts, nodes, "document")
        node_texts = prefiltered.dropDuplicates(["document"]).join(nodes, "document")
        return node_texts.select("node", shingle_col.alias("found")).select(
            "node", "found.*"
        )

    def with_reach(self, sets: DataFrame) -> DataFrame:
        """Return each node's exclusive shingle count (``own``) and maximum match size (``reach``).

        Nodes that cannot match a set of any size are dropped.
        """
        exclusive_counts = _count_exclusive_items(
            sets.selectExpr("node", "explode(shingles) AS item"), "node"
        )
        numerator, denominator = self.holes.threshold.as_integer_ratio()
        reach_expr = (
            f"(size - own) * {numerator + denominator} DIV {numerator} - size AS reach"
        )
        nodes = (
            sets.select("node", "size")
            .join(exclusive_counts, "node", "left")
            .fillna(0, "own")
        )
        return nodes.selectExpr("*", reach_expr).filter(
            f"reach * {denominator} >= size * {numerator}"
        )

    def first_tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition each candidate group into ``tiles``, replicating its pivot to each one."""
        parts_expr = "IF(node = circle, sequence(0L, tiles - 1), array(pmod(xxhash64(node), tiles)))"
        return members.selectExpr("*", f"explode({parts_expr}) AS part").selectExpr(
            "xxhash64(circle, part) AS tile",
            *("node", "reach", "node AS label", "true AS asks", "true AS answers"),
        )

    def second_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each node outside its group's largest component with all others."""
        components = members.groupBy("circle", "label").agg(
            expr(f"{_LOAD_SQL} AS load")
        )
        group_stats = components.groupBy("circle").agg(
            expr("max(struct(load, label)).label AS largest"),
            expr(f"ceil(max(load) / {self.room}) AS inner_parts"),
            expr(f"ceil((sum(load) - max(load)) / {self.room}) AS outer_parts"),
        )
        part_expr = """IF(label = largest, outer_parts + pmod(xxhash64(node), inner_parts),
                     pmod(xxhash64(node), outer_parts))"""
        other_parts_expr = (
            "sequence(0L, outer_parts + IF(label = largest, 0, inner_parts) - 1)"
        )
        return (
            lookup(
                members,
                group_stats.filter("outer_parts > 0"),
                ["circle"],
                ["node"],
                "inner",
            )
            .selectExpr(
                "*", f"{part_expr} AS part", f"explode({other_parts_expr}) AS other"
            )
            .selectExpr(
                "xxhash64(circle, least(part, other), greatest(part, other)) AS tile",
                *(
                    "node",
                    "reach",
                    "label",
                    "part <= other AS asks",
                    "part >= other AS answers",
                ),
            )
        )

    def verified(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        """Return ``(node, parent)`` edges between the labels of similar nodes in each tile."""
        scheme = self.holes

        def verify_tile(tile: pa.Table) -> pa.Table:
            edges = np.array(find_tile_edges(tile, scheme), np.int64).reshape(-1, 2)
            return pa.table(list(edges.T), names=["node", "parent"])

        tiles = lookup(
            assignments, sets.select("node", "shingles"), ["node"], ["tile"], "inner"
        )
        return tiles.groupBy("tile").applyInArrow(
            verify_tile, "node BIGINT, parent BIGINT"
        )

    def connected(self, sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the component ``root`` of each non-root ``node`` that has an edge."""
        nodes = scratch.table(self.with_reach(sets))
        assignments = scratch.table(
            _select_prefix_blocks(sets.select("node", "sketches"), nodes)
        )
        members = scratch.table(
            _prune_by_overlap_bound(
                scratch.table(_assign_candidate_groups(assignments)), self.room
            )
        )
        roots = find_component_roots(
            scratch.table(self.verified(self.first_tiles(members), sets)), scratch
        )
        if (multi_tile_members := members.filter("tiles > 1")).isEmpty():
            return roots
        labeled = multi_tile_members.join(roots, "node", "left").withColumn(
            "label", nvl("root", "node")
        )
        if (
            assignments := scratch.table(self.second_tiles(scratch.table(labeled)))
        ).isEmpty():
            return roots
        new_edges = scratch.table(self.verified(assignments, sets))
        return (
            roots
            if new_edges.isEmpty()
            else find_component_roots(new_edges.union(roots), scratch)
        )


def find_tile_edges(tile: pa.Table, scheme: PigeonholeScheme) -> list[tuple[int, int]]:
    """Return edges between the labels of similar nodes in a tile.

    Each probe node (``asks``) is compared with the target nodes (``answers``), skipping those it is
    already connected to.
    """
    sets = Sets.of_lists(tile["shingles"].combine_chunks())
    sizes = sets.sizes
    sketches = sets.dense_sketches()
    max_match_size = tile["reach"].to_numpy()
    is_probe = tile["asks"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    is_target = tile["answers"].to_numpy().copy()
    edges = []
    probe_order = np.argsort(sizes - max_match_size)
    for probe in probe_order[is_probe[probe_order]]:
        is_target[probe] = False
        is_candidate = (
            is_target
            & (labels != labels[probe])
            & (sizes <= max_match_size[probe])
            & (max_match_size >= sizes[probe])
        )
        candidates = np.flatnonzero(is_candidate)
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            hamming <= scheme.tolerated(sizes[candidates] + sizes[probe])
        ]
        if not len(candidates):
            continue
        size_sums = sizes[candidates] + sizes[probe]
        is_similar = size_sums - 2 * sets.overlaps(
            probe, candidates
        ) <= scheme.tolerated(size_sums)
        matched_labels = np.unique(labels[candidates[is_similar]])
        edges += [(label, labels[probe]) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return edges


def _count_exclusive_items(items: DataFrame, key_col: str) -> DataFrame:
    """Count the items exclusive to each key as ``own``, omitting keys that have none."""
    item_counts = items.groupBy("item").agg(
        count("*").alias("holders"), F.min(key_col).alias(key_col)
    )
    return (
        item_counts.filter("holders = 1").groupBy(key_col).agg(count("*").alias("own"))
    )


def _with_node_ids(entries: DataFrame) -> DataFrame:
    """Assign each row a ``node``: the first row with the same set, or itself for an empty set."""
    rows = entries.filter("home").select("row", "document.doc_id", "digest", "size")
    first_rows = rows.groupBy("digest").agg(
        F.min("row").alias("node"), count("*").alias("copies")
    )
    joined = lookup(rows, first_rows.filter("copies > 1"), ["digest"], ["row"])
    return joined.selectExpr("row", "doc_id", "size", "nvl(node, row) AS node")


def _find_candidate_nodes(entries: DataFrame, rows: DataFrame) -> DataFrame:
    """Return ``node`` and ``document`` for sets with enough shared blocks in at least one band."""
    deduplicated = anti_join(entries, rows.filter("row != node").select("row"), "row")
    exclusive_counts = _count_exclusive_items(
        deduplicated.selectExpr("entry", "explode(blocks) AS item"), "entry"
    )
    candidates = deduplicated.join(exclusive_counts, "entry", "left").filter(
        "nvl(own, 0) <= slack"
    )
    return candidates.selectExpr("row AS node", "document").distinct()


def _select_prefix_blocks(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return a row per node and shared ``block`` among the ``slack + 1`` rarest of each sketch.

    The rarest block that two similar sets have in common is in this prefix for both of them.
    """
    blocks = sketches.selectExpr(
        "node", "posexplode(sketches) AS (nth, sketch)"
    ).selectExpr(
        *("node", "nth", "size(sketch.blocks) - sketch.slack - 1 AS spare"),
        "explode(sketch.blocks) AS block",
    )
    shared_blocks = blocks.groupBy("block").count().filter("count > 1")
    frequency_rank_expr = (
        "row_number() OVER (PARTITION BY node, nth ORDER BY count DESC, block)"
    )
    return (
        lookup(blocks, shared_blocks, ["block"], ["node"], "inner")
        .join(nodes.hint("shuffle_hash"), "node")
        .withColumn("commonness", expr(frequency_rank_expr))
        .filter("commonness > spare")
        .select("block", *nodes.columns)
    )


def _assign_candidate_groups(prefix_blocks: DataFrame) -> DataFrame:
    """Return one row per node and candidate group (``circle``).

    A group is keyed by a bucket's pivot: its node with the lowest fraction of exclusive shingles.
    """
    pivot = expr("min(struct(own / size, node)).node AS circle")
    buckets = (
        prefix_blocks.groupBy("block")
        .agg(pivot, count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    members = lookup(prefix_blocks, buckets, ["block"], ["node"], "inner")
    return members.select("circle", "node", "size", "reach").distinct()


def _prune_by_overlap_bound(members: DataFrame, tile_capacity: int) -> DataFrame:
    """Keep members that may have a match in their group, and add the group's number of ``tiles``.

    Both sets in a pair must have a ``reach`` of at least the smaller set's size.
    """
    group_stats = members.groupBy("circle").agg(
        expr("min(IF(reach >= size, size, NULL)) AS smallest"),
        expr(f"ceil({_LOAD_SQL} / {tile_capacity}) AS tiles"),
    )
    return lookup(members, group_stats, ["circle"], ["node"], "inner").filter(
        "reach >= smallest"
    )


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_shingles: int = 1 << 17,
    block_bits: int = PigeonholeScheme.block_bits,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Two documents are connected if the Jaccard similarity of their word shingle sets is at least
    ``threshold``, compared using integer arithmetic. Shingles are identified by 64-bit hashes. A
    component's id is its smallest document id, and is null only if all of its ids are null.
    ``tile_shingles`` and ``block_bits`` control how work is partitioned and do not affect the result.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and
    forms a singleton component. Duplicate rows are preserved, and sharing an id does not by itself
    connect two rows.
    """
    if not 0 < threshold <= 1 or min(shingle_words, tile_shingles) < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and shingles and tiles not be empty"
        )
    scheme = PigeonholeScheme(Fraction(threshold).limit_denominator(), block_bits)
    similarity_join = _SimilarityJoin(scheme, shingle_words, tile_shingles)
    texts = docs.select(document_key().alias("document"), "text")
    with ScratchSpace() as scratch:
        with ScratchSpace() as sketch_scratch:
            entries = sketch_scratch.table(similarity_join.sketched(texts))
            rows = scratch.table(_with_node_ids(entries))
            candidates = scratch.table(_find_candidate_nodes(entries, rows))
        roots = similarity_join.connected(
            scratch.table(similarity_join.shingled(texts, candidates)), scratch
        )
        rows = lookup(rows, roots, ["node"], ["row"])
        rows = scratch.table(rows.withColumn("root", nvl("root", "node")))
        components = rows.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), count("*").alias("component_size")
        )
        return stored(
            lookup(rows, components, ["root"], ["row"], "inner").selectExpr(
                "doc_id", "size AS n_shingles", "component_id", "component_size"
            )
        )
