"""Polygon layers: countries, provinces and the two hexagon grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Layers that the placement jobs use.
LAYERS = ("countries", "provinces", "hexbins2", "hexbins5")

#: Country code fixes applied by name in the countries layer: name, iso_a2, iso_a3.
COUNTRY_CODE_PATCHES = [("France", "FR", "FRA"), ("Norway", "NO", "NOT")]

LAYER_COLUMNS = [
    "layer", "gid", "name", "iso_a2", "iso_a3", "region_code", "rings",
    "min_lon", "min_lat", "max_lon", "max_lat", "num_polygons", "num_vertices",
]


def country_code_patches(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(COUNTRY_CODE_PATCHES, "name string, patch_a2 string, patch_a3 string")


def load_boundary_layers(boundaries: DataFrame, patches: DataFrame) -> DataFrame:
    """The four layers with patched country codes, bounding boxes and sizes.

    ``patches`` (name, patch_a2, patch_a3) overrides the codes of countries
    records with exactly that name; provinces keep their stored codes.
    """
    layers = boundaries.where(F.col("layer").isin(*LAYERS)).dropDuplicates(["layer", "gid"])
    is_country = F.col("layer") == "countries"
    patched = layers.join(F.broadcast(patches), "name", "left").select(
        "layer", "gid", "name",
        F.when(is_country & F.col("patch_a2").isNotNull(), F.col("patch_a2")).otherwise(F.col("iso_a2")).alias("iso_a2"),
        F.when(is_country & F.col("patch_a3").isNotNull(), F.col("patch_a3")).otherwise(F.col("iso_a3")).alias("iso_a3"),
        "region_code", "rings",
    )
    vertices = F.flatten(F.flatten(F.col("rings")))
    xs = F.transform(vertices, lambda v: v[0])
    ys = F.transform(vertices, lambda v: v[1])
    return patched.select(
        "layer", "gid", "name", "iso_a2", "iso_a3", "region_code", "rings",
        F.array_min(xs).alias("min_lon"),
        F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"),
        F.array_max(ys).alias("max_lat"),
        F.size("rings").cast("int").alias("num_polygons"),
        F.size(vertices).cast("int").alias("num_vertices"),
    )


def layer(layers: DataFrame, name: str) -> DataFrame:
    return layers.where(F.col("layer") == name)
