"""Planar geometry on GeoJSON coordinates.

A position is a ``[lon, lat]`` array and a ring is a closed array of positions. A polygon is an
array of rings with the exterior ring first, and a shape is an array of polygons.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SHAPE_TYPE = "ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_shape(geometry: str) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into a shape; null for other or malformed input."""
    # from_json stops after the first value, so append a sentinel field to detect trailing content.
    parsed_sql = f"""from_json(
        concat('{{"body":', {geometry}, ',"complete":true}}'),
        'body STRUCT<type: STRING, coordinates: STRING>, complete BOOLEAN',
        {_STRICT_JSON_OPTIONS})"""
    return expr(f"""from_json(
            transform(array({parsed_sql}), parsed -> CASE IF(parsed.complete, parsed.body.type, NULL)
                WHEN 'Polygon' THEN concat('[', coalesce(parsed.body.coordinates, ''), ']')
                WHEN 'MultiPolygon' THEN coalesce(parsed.body.coordinates, '[]')
            END)[0],
            '{SHAPE_TYPE}')""")


def _ring_edges_sql(ring: str) -> str:
    return f"""transform(
        slice({ring}, 2, size({ring})),
        (head, i) -> named_struct(
            'x1', {ring}[i][0], 'y1', {ring}[i][1], 'x2', head[0], 'y2', head[1]))"""


def polygon_edges(polygon: str) -> Column:
    """Return the edges of all rings in a polygon as ``(x1, y1, x2, y2)`` structs."""
    return expr(f"flatten(transform({polygon}, ring -> {_ring_edges_sql('ring')}))")


def mean_edge_lat_span(polygon: str) -> Column:
    """Return the mean absolute latitude difference between the endpoints of a polygon's edges."""
    spans = (
        "transform(slice(ring, 2, size(ring)), (head, i) -> abs(head[1] - ring[i][1]))"
    )
    total = f"aggregate(flatten(transform({polygon}, ring -> {spans})), 0D, (sum, r) -> sum + r)"
    return expr(f"{total} / (size(flatten({polygon})) - size({polygon}))")


def bounding_box(positions: str) -> Column:
    """Return the bounding box of a position array as a ``(west, south, east, north)`` struct."""
    lons, lats = (f"transform({positions}, p -> p[{axis}])" for axis in (0, 1))
    return expr(f"""named_struct('west', array_min({lons}), 'south', array_min({lats}),
                         'east', array_max({lons}), 'north', array_max({lats}))""")


def area_and_centroid(shape: str) -> Column:
    """Return an ``(area, centroid_lon, centroid_lat)`` struct for a shape, excluding its holes.

    Rings may have any winding order. Each is summed as a triangle fan from its own first vertex,
    which preserves precision for small rings far from the origin.
    """
    x1 = "(e.x1 - ring[0][0])"
    y1 = "(e.y1 - ring[0][1])"
    x2 = "(e.x2 - ring[0][0])"
    y2 = "(e.y2 - ring[0][1])"
    triangle_area = f"({x1} * {y2} - {x2} * {y1}) / 2"
    zero_moments = "named_struct('area', 0D, 'x', 0D, 'y', 0D)"
    sign = "IF(ring_number = 0, 1, -1) * signum(m.area)"
    ring_moments = f"""aggregate(
        {_ring_edges_sql("ring")},
        {zero_moments},
        (m, e) -> named_struct(
            'area', m.area + {triangle_area},
            'x', m.x + {triangle_area} * (ring[0][0] + e.x1 + e.x2) / 3,
            'y', m.y + {triangle_area} * (ring[0][1] + e.y1 + e.y2) / 3),
        m -> named_struct('area', {sign} * m.area, 'x', {sign} * m.x, 'y', {sign} * m.y))"""
    return expr(f"""aggregate(
            flatten(transform({shape}, rings ->
                transform(rings, (ring, ring_number) -> {ring_moments}))),
            {zero_moments},
            (total, part) -> named_struct(
                'area', total.area + part.area, 'x', total.x + part.x, 'y', total.y + part.y),
            total -> named_struct(
                'area', total.area,
                'centroid_lon', try_divide(total.x, total.area),
                'centroid_lat', try_divide(total.y, total.area)))""")
