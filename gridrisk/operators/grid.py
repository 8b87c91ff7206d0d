"""The grid of weather nodes and nearest-node lookup for points."""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from gridrisk.functions.numeric import bucketize
from gridrisk.functions.sql import array_literal
from gridrisk.operators.joins import lookup

AXES = ("lat", "lon")

# Axis values are embedded in query plans as literals. Their count grows with the square root of
# the node count: this limit, across both axes, allows a square grid of a trillion nodes.
MAX_COORDINATES = 2_000_000


class Extent(NamedTuple):
    """The bounding box of a grid and the number of values on each axis."""

    south: float
    north: float
    height: int
    west: float
    east: float
    width: int


def collect_axis_values(coordinates: DataFrame) -> dict[str, list[float]]:
    """Collect the sorted distinct values of both axes from rows of ``axis`` and ``value``."""
    rows = coordinates.distinct().take(MAX_COORDINATES + 1)
    if len(rows) > MAX_COORDINATES:
        raise ValueError(
            f"over {MAX_COORDINATES:,} distinct coordinates: is this a lattice?"
        )
    return {
        axis: sorted(value for name, value in rows if name == axis) for axis in AXES
    }


def build_grid_nodes(coordinates: DataFrame) -> DataFrame:
    """Build a node for every (lat, lon) combination from rows of ``axis`` and ``value``.

    Nodes are numbered in row-major order from the south-west and include their index on each axis.
    """
    axes = collect_axis_values(coordinates)
    height, width = map(len, axes.values())
    return coordinates.sparkSession.range(height * width).selectExpr(
        "id AS node_id",
        f"int(id DIV {width}) AS lat_idx",
        f"int(id % {width}) AS lon_idx",
        *(
            f"{array_literal(axes[axis] or [0], 'FLOAT')}[{axis}_idx] AS {axis}"
            for axis in AXES
        ),
    )


class Grid:
    """A rectilinear grid of ``(node_id, lat, lon)`` nodes, whose spacing may be uneven."""

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes.selectExpr(
            "node_id", "double(lat) AS lat", "double(lon) AS lon"
        )

    @cached_property
    def axes(self) -> dict[str, list[float]]:
        return collect_axis_values(self.nodes.unpivot([], list(AXES), "axis", "value"))

    @cached_property
    def extent(self) -> Extent:
        axis_extents = (
            (min(v, default=None), max(v, default=None), len(v))
            for v in self.axes.values()
        )
        return Extent(*chain(*axis_extents))

    @property
    def size(self) -> int:
        return self.extent.height * self.extent.width

    @cached_property
    def indexed_nodes(self) -> DataFrame:
        """The nodes with ``lat_idx`` and ``lon_idx``, their indices on the ascending axes."""
        return self.with_indices(self.nodes)

    def with_indices(self, points: DataFrame) -> DataFrame:
        """Add the indices of the nearest lat and lon, with no distance limit.

        Ties go to the larger value. A missing coordinate gets index -1, which matches no node.
        """
        for axis, values in self.axes.items():
            index = bucketize(axis, [(a + b) / 2 for a, b in pairwise(values)])
            points = points.withColumn(f"{axis}_idx", coalesce(index, lit(-1)))
        return points

    def with_nearest_node(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the ``node_id`` nearest to each point; null where a coordinate is missing."""
        index_columns = ["lat_idx", "lon_idx"]
        nodes = self.indexed_nodes.select("node_id", *index_columns)
        snapped = self.with_indices(points)
        return lookup(snapped, nodes, index_columns, key, size=self.size).drop(
            *index_columns
        )
