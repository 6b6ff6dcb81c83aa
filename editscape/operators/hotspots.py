"""Hexagons around which editing is denser or thinner than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Corners that differ by no more than this in both coordinates, in degrees, are the same.
SAME_CORNER = 0.00001


def hexagon_neighbours(hexagons: DataFrame) -> DataFrame:
    """layer, gid, other for hexagons of one layer that have two corners in common.

    Corners meet in small cells as wide as the tolerance, each looking into the
    cells around its own, so that the join is on equal keys.
    """
    corners = hexagons.select("layer", "gid", F.explode(F.flatten(F.flatten("rings"))).alias("at")).select("layer", "gid", F.col("at")[0].alias("x"), F.col("at")[1].alias("y")).distinct()
    cell = {f"c{axis}": F.floor(F.col(axis) / SAME_CORNER) for axis in "xy"}
    around = corners.withColumns(cell)
    for axis in cell:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    others = corners.withColumns(cell).withColumnsRenamed({"gid": "other", "x": "other_x", "y": "other_y"})
    # The tolerance is a little wider than stated, so that decimal coordinates exactly that far apart are equal.
    same = (F.abs(F.col("x") - F.col("other_x")) <= SAME_CORNER * (1 + 1e-6)) & (F.abs(F.col("y") - F.col("other_y")) <= SAME_CORNER * (1 + 1e-6))
    shared = around.join(others, ["layer", *cell]).where(same & (F.col("gid") != F.col("other")))
    return shared.groupBy("layer", "gid", "other").agg(F.count_distinct("x", "y").alias("corners")).where("corners >= 2").drop("corners")


def hexbin_hotspots(hexagons: DataFrame, density: DataFrame) -> DataFrame:
    """layer, gid, revisions, neighbours, z for every hexagon of each layer.

    ``density`` is ``hexbin_article_density``. ``z`` is the Getis-Ord Gi* score of a hexagon
    and its neighbours among all hexagons of the layer; it is null where it has no spread.
    """
    key = ["layer", "gid"]
    edits = density.groupBy(*key).agg(F.sum("total_revisions").alias("revisions"))
    valued = hexagons.select(*key).join(edits, key, "left").select(*key, F.coalesce("revisions", F.lit(0)).alias("revisions"))
    layers = valued.groupBy("layer").agg(F.count(F.lit(1)).alias("n"), F.avg("revisions").alias("m"), F.stddev_pop("revisions").alias("s"))
    near = hexagon_neighbours(hexagons).join(valued.withColumnsRenamed({"gid": "other", "revisions": "near"}), ["layer", "other"])
    around = near.groupBy(*key).agg(F.count(F.lit(1)).alias("neighbours"), F.sum("near").alias("near"))
    k, n = F.coalesce("neighbours", F.lit(0)) + 1, F.col("n")
    total = F.col("revisions") + F.coalesce("near", F.lit(0))
    spread = F.when(n > 1, F.col("s") * F.sqrt((n * k - k * k) / (n - 1)))
    z = F.when(spread > 0, (total - k * F.col("m")) / spread)
    return valued.join(around, key, "left").join(layers, "layer").select(*key, "revisions", (k - 1).cast("int").alias("neighbours"), z.alias("z"))
