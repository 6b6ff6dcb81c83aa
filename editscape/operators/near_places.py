"""Nearest article of another edition, within a radius on the sphere.

Places become points in space, filed under cubes whose edge is the radius. Two
places within the radius lie in the same cube or in neighbouring ones, also across
the 180-degree meridian and around the poles, so an equi-join on cubes finds every pair.

Editions mostly copy each other's coordinates, so pairs are formed between different
coordinates only. Each then keeps its closest article of every edition, at most one entry
per edition, from which the articles at that place take what they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
RADIUS_KM = 10.0
#: Distances that differ by less than this many decimals of a km count as equal.
DECIMALS = 7


def _in_space(lat: Column, lon: Column) -> list[Column]:
    """x, y and z in km of a place on the sphere."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [axis * EARTH_RADIUS_KM for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def near_places(tags: DataFrame, radius: float = RADIUS_KM) -> DataFrame:
    """wiki, page, near_wiki, near_page, distance_km, other_wikis for every tag with valid coordinates.

    Equally close articles go to the smallest edition name, then the smallest page.
    Tags without coordinates, or with ones out of range, give no row and are never matched.
    """
    lat, lon = F.col("lat").cast("double"), F.col("lon").cast("double")
    located = tags.select("wiki", "page", lat.alias("lat"), lon.alias("lon")).where("lat between -90 and 90 and lon between -180 and 180")
    sites = located.groupBy("lat", "lon", "wiki").agg(F.min("page").alias("page"))
    axes = ("x", "y", "z")
    space = _in_space(F.col("lat"), F.col("lon"))
    places = located.select("lat", "lon").distinct().withColumns(dict(zip(axes, space, strict=True)))
    # A little above the radius, so that rounding can't put a pair at exactly that distance two cubes apart.
    cube = {f"c{axis}": F.floor(F.col(axis) / (radius * (1 + 1e-9))) for axis in axes}
    targets = places.withColumns(cube).withColumnsRenamed({name: f"near_{name}" for name in ("lat", "lon", *axes)})
    around = places.withColumns(cube)
    for axis in axes:
        step = F.col(f"c{axis}")
        around = around.withColumn(f"c{axis}", F.explode(F.array(step - 1, step, step + 1)))
    squares = sum((F.col(axis) - F.col(f"near_{axis}")) ** 2 for axis in axes)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(squares) / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    close = around.join(targets, list(cube)).select("lat", "lon", "near_lat", "near_lon", distance.alias("distance")).where(F.col("distance") <= radius)
    found = close.join(sites.withColumnsRenamed({"lat": "near_lat", "lon": "near_lon"}), ["near_lat", "near_lon"])
    best = F.min(F.struct(F.round("distance", DECIMALS).alias("rounded"), "wiki", "page", "distance"))
    per_place = found.groupBy("lat", "lon", "wiki").agg(best.alias("near")).groupBy("lat", "lon").agg(F.sort_array(F.collect_list("near")).alias("near"))
    others = F.filter("near", lambda one: one["wiki"] != F.col("own"))
    nearest = F.get(F.col("others"), F.lit(0))
    return (
        located.withColumnRenamed("wiki", "own")
        .withColumnRenamed("page", "own_page")
        .join(per_place, ["lat", "lon"])
        .withColumn("others", others)
        .select(
            F.col("own").alias("wiki"),
            F.col("own_page").alias("page"),
            nearest["wiki"].alias("near_wiki"),
            nearest["page"].alias("near_page"),
            nearest["distance"].alias("distance_km"),
            F.size("others").cast("bigint").alias("other_wikis"),
        )
    )
