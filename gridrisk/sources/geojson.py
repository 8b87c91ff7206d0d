"""Read and write municipal boundaries as GeoJSON features."""

from pyspark.sql import DataFrame, SparkSession

from gridrisk.sources.json_objects import read_objects
from gridrisk.workspace import materialized

_FEATURE_SCHEMA = (
    "type STRING, properties STRUCT<municipality_id: STRING>, geometry STRING"
)


def write_features(boundaries_df: DataFrame, folder: str) -> None:
    """Write rows with a parsed ``shape`` as newline-delimited GeoJSON, which is splittable."""

    def build_feature_sql(geometry_type: str, coordinates: str) -> str:
        return f"""to_json(struct(
            'Feature' AS type,
            feature_id AS id,
            struct(municipality_id) AS properties,
            struct('{geometry_type}' AS type, {coordinates} AS coordinates) AS geometry))"""

    is_polygon = "get_json_object(geometry, '$.type') = 'Polygon'"
    polygon_sql = build_feature_sql("Polygon", "get(shape, 0)")
    multipolygon_sql = build_feature_sql("MultiPolygon", "shape")
    boundaries_df.selectExpr(
        f"IF({is_polygon}, {polygon_sql}, {multipolygon_sql})"
    ).write.text(folder)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(feature_id, municipality_id, geometry)`` from files written by ``write_features``."""
    features_df = spark.read.schema(f"id BIGINT, {_FEATURE_SCHEMA}").json(
        path, mode="FAILFAST"
    )
    return features_df.selectExpr(
        "id AS feature_id", "properties.municipality_id", "geometry"
    )


def read_external_features(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(feature_id, municipality_id, geometry)`` from external GeoJSON files.

    ``feature_id`` is assigned in file order. Each file must hold one FeatureCollection or a
    sequence of features, such as one per line; anything else is an error. Both formats are split
    across tasks unless the whole file is compressed.
    """
    parse_expr = (
        f"from_json(json, '{_FEATURE_SCHEMA}', map('mode', 'FAILFAST')) AS feature"
    )
    features_df = materialized(
        read_objects(spark, path, "features").selectExpr("position", parse_expr)
    )
    if not features_df.filter("NOT feature.type <=> 'Feature'").isEmpty():
        raise ValueError(
            f"{path} holds neither GeoJSON features nor FeatureCollections"
        )
    return features_df.selectExpr(
        "position AS feature_id",
        "feature.properties.municipality_id",
        "feature.geometry",
    )
