"""Jobs for land use, municipality boundaries and municipality statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gridrisk.domain import MUNICIPALITY_ATTRIBUTES, UNKNOWN_LAND_USE
from gridrisk.functions.numeric import scaled
from gridrisk.functions.text import land_use_label, normalize_municipality_id
from gridrisk.operators.enrich import deduplicate_statistics
from gridrisk.operators.joins import lookup, with_global_min_max, with_global_aggregates
from gridrisk.operators.nearest_site import find_nearest_sites
from gridrisk.operators.polygons import compute_geometry_metrics, with_parsed_geometry
from gridrisk.operators.quality import value_counts
from gridrisk.session import create_local_df
from gridrisk.sources.catalog import Catalog
from gridrisk.territory import Territory


def land_use_composition(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Return the pixel count and share of each land-use class, labelled from the raster legend."""
    raster = Territory(spark, data_dir, prepared_dir).raster
    legend = create_local_df(
        spark, raster.header.legend.items(), "code INT, label STRING"
    )
    class_counts = (
        value_counts(raster.pixels, "code")
        .join(legend, "code", "full")
        .fillna({"label": UNKNOWN_LAND_USE, "n": 0})
    )
    return with_global_aggregates(
        class_counts, "count(*) AS total", of=raster.pixels
    ).selectExpr("code", "label", "n AS pixels", "try_divide(n, total) AS share")


def nearest_site_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pixel by its nearest survey site and flag whether the raster class matches."""
    read_table = Catalog(spark, data_dir).read_verbatim
    return find_nearest_sites(
        read_table("land_use_pixels"), read_table("land_survey_sites")
    ).selectExpr(
        "row_idx",
        "col_idx",
        "site_id",
        "dist2",
        "site_code",
        "site_code = code AS agrees",
    )


def municipality_land_use(
    spark: SparkSession, data_dir: str, *, prepared_dir: str | None = None
) -> DataFrame:
    """Compute each municipality's land-use distribution from the pixel centres it contains."""
    territory = Territory(spark, data_dir, prepared_dir).prepare("raster", "boundaries")
    pixel_cols = ["row_idx", "col_idx", "code"]
    return (
        territory.boundaries.containing(territory.raster.centres(), pixel_cols)
        .groupBy("municipality_id", land_use_label("code").alias("land_use"))
        .agg(count("*").alias("pixels"))
        .selectExpr(
            "*", "pixels / sum(pixels) OVER (PARTITION BY municipality_id) AS share"
        )
    )


def largest_municipalities(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the ``top`` largest boundaries by area, with centroids for label placement."""
    features = with_parsed_geometry(Catalog(spark, data_dir).read("municipalities"))
    order_by = "round(area, 9) DESC, feature_id"
    return (
        compute_geometry_metrics(features.filter("shape IS NOT NULL"))
        .orderBy(F.round("area", 9).desc(), "feature_id")
        .limit(top)
        .selectExpr(
            f"row_number() OVER (ORDER BY {order_by}) AS rank",
            "feature_id",
            "municipality_id",
            "area",
            "centroid_lon",
            "centroid_lat",
        )
    )


def choropleth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join boundaries to municipality statistics and add min-max scaled values for choropleths."""
    read_table = Catalog(spark, data_dir).read
    features = read_table("municipalities").select("feature_id", "municipality_id")
    attributes = deduplicate_statistics(read_table("socioeconomic"))
    joined = lookup(features, attributes, ["municipality_id"], ["feature_id"])
    scaled_cols = (
        scaled(c, f"{c}_low", f"{c}_high", 0).alias(f"{c}_scaled")
        for c in MUNICIPALITY_ATTRIBUTES
    )
    return with_global_min_max(joined, MUNICIPALITY_ATTRIBUTES).select(
        *features.columns, *MUNICIPALITY_ATTRIBUTES, *scaled_cols
    )


def municipality_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the boundaries and statistics for duplicate, unmatched or malformed municipality IDs."""
    read_table = Catalog(spark, data_dir).read
    boundary_counts = value_counts(read_table("municipalities"), "municipality_id")
    stats_counts = value_counts(read_table("socioeconomic"), "municipality_id")
    id_counts = (
        boundary_counts.withColumnRenamed("n", "features")
        .join(
            stats_counts.withColumnRenamed("n", "stat_rows"), "municipality_id", "full"
        )
        .fillna(0, ["features", "stat_rows"])
        .withColumn("standard_id", normalize_municipality_id("municipality_id"))
    )
    boundary_ids = boundary_counts.selectExpr(
        "municipality_id AS standard_id", "true AS known"
    )
    return lookup(
        id_counts, boundary_ids, ["standard_id"], ["municipality_id"]
    ).selectExpr(*id_counts.columns, "features = 0 AND known IS NOT NULL AS repairable")
