"""Connected-component labelling of grid nodes.

Each task labels the local components (patches) of one tile on one day. Patches that touch across
tile borders form a much smaller graph, which is contracted by joins, so a region can span the grid.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from gridrisk.operators.joins import lookup
from gridrisk.workspace import materialized


def label_connected_components(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Label each cell with the lowest cell index in its 4-connected component."""
    rows = rows - rows.min()
    columns = columns - columns.min()
    labels = np.arange(len(rows))
    index_grid = np.full((rows.max() + 2, columns.max() + 2), -1)
    index_grid[rows, columns] = labels
    neighbours = np.concatenate(
        [index_grid[rows + 1, columns], index_grid[rows, columns + 1]]
    )
    edges = np.stack([np.tile(labels, 2), neighbours])[:, neighbours >= 0]
    while np.any((endpoint_labels := labels[edges])[0] != endpoint_labels[1]):
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while np.any(labels[labels] != labels):
            labels = labels[labels]
    return labels


def with_regions(nodes: DataFrame, tile: int = 256) -> DataFrame:
    """Add ``region``, the label of each node's 4-connected component on its ``date``.

    ``nodes`` must have ``date``, ``node_id``, ``lat_idx`` and ``lon_idx``. A region is labelled
    with the ID of one of its nodes.
    """

    def label_tile(cells: pa.Table) -> pa.Table:
        cells = cells.drop_columns(["tile_row", "tile_column"])
        root_indices = label_connected_components(
            cells["lat_idx"].to_numpy(), cells["lon_idx"].to_numpy()
        )
        return cells.append_column("patch", cells["node_id"].take(root_indices))

    schema = nodes.selectExpr("*", "node_id AS patch").schema
    tiled = nodes.selectExpr(
        "*", f"lat_idx DIV {tile} tile_row", f"lon_idx DIV {tile} tile_column"
    )
    patches = materialized(
        tiled.groupBy("date", "tile_row", "tile_column").applyInArrow(
            label_tile, schema
        )
    )
    patch_to_region = _contract_graph(_find_cross_tile_edges(patches, tile))
    if patch_to_region is None:
        return patches.withColumnRenamed("patch", "region")
    labelled = lookup(patches, patch_to_region, ["date", "patch"], ["node_id"])
    return labelled.selectExpr(*nodes.columns, "coalesce(region, patch) AS region")


def _find_cross_tile_edges(patches: DataFrame, tile: int) -> DataFrame:
    """Return edges ``(date, a, b)`` between patches that are adjacent across a tile border."""
    # Doubling the coordinates gives two adjacent nodes the same key for their shared side.
    border_sides_sql = f"""inline(array(
        IF(lat_idx % {tile} = 0, struct(2 * lat_idx - 1 AS y, 2 * lon_idx AS x), NULL),
        IF((lat_idx + 1) % {tile} = 0, struct(2 * lat_idx + 1 AS y, 2 * lon_idx AS x), NULL),
        IF(lon_idx % {tile} = 0, struct(2 * lat_idx AS y, 2 * lon_idx - 1 AS x), NULL),
        IF((lon_idx + 1) % {tile} = 0, struct(2 * lat_idx AS y, 2 * lon_idx + 1 AS x), NULL)))"""
    return (
        patches.selectExpr("date", "patch", border_sides_sql)
        .filter("y IS NOT NULL")
        .groupBy("date", "y", "x")
        .agg(F.min("patch").alias("a"), F.max("patch").alias("b"))
        .select("date", "a", "b")
    )


def _contract_graph(edges: DataFrame) -> DataFrame | None:
    """Return ``(date, patch, region)`` for all connected patches, or None if there are none.

    Each iteration maps every vertex to the lowest-hashing vertex among itself and its neighbours.
    Rehashing each time shrinks even a long chain by a constant fraction, so the iteration count is
    logarithmic (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    regions = None
    for step in count():
        edges = materialized(edges.filter("a != b").distinct())
        if edges.isEmpty():
            return regions
        candidates = edges.selectExpr(
            "date", "explode(array(a, b)) AS region", "a", "b"
        ).selectExpr(
            "date",
            "region",
            f"IF(xxhash64({step}, a) < xxhash64({step}, b), a, b) AS choice",
        )
        leaders = materialized(
            candidates.groupBy("date", "region").agg(
                expr(f"min_by(choice, xxhash64({step}, choice)) AS leader")
            )
        )
        if regions is None:
            regions = leaders.selectExpr("date", "region AS patch", "leader AS region")
        else:
            regions = materialized(
                _relabel_vertices(regions, "region", leaders, "patch")
            )
        edges = _relabel_vertices(
            _relabel_vertices(edges, "a", leaders, "b"), "b", leaders, "a"
        )
        edges = edges.selectExpr("date", "least(a, b) AS a", "greatest(a, b) AS b")


def _relabel_vertices(
    df: DataFrame, vertex_col: str, leaders: DataFrame, key: str
) -> DataFrame:
    """Replace ``vertex_col`` with its leader; vertices with no remaining edges are unchanged."""
    leaders = leaders.withColumnRenamed("region", vertex_col)
    joined = lookup(df, leaders, ["date", vertex_col], [key])
    return joined.withColumn(vertex_col, coalesce("leader", vertex_col)).drop("leader")
