"""Point-in-polygon joins without a spatial library.

A point lies strictly inside a multipolygon when it is strictly inside the
outer ring of one of its polygons and neither inside nor on any hole of that
polygon.  Membership is decided by counting crossings of a horizontal ray with
ring edges (even-odd rule, decided by the sign of a cross product, never by
division); a point on an edge or vertex is on the boundary and never matches.

The join is made of equi-joins so that it plans as hash or broadcast joins:

1. every record's bounding box is cut into grid cells, and points meet the
   records whose box cell they fall in (then the exact box test);
2. every ring edge is assigned to the latitude bands it spans, and a
   candidate (point, record) meets only that record's edges in the point's
   band, which are all the edges a horizontal ray through the point can hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Height in degrees of the latitude bands that edges are filed under.
BAND_HEIGHT = 1.0
#: Size in degrees of the grid cells used to find candidate records.
CELL_SIZE = 2.0


def layer_edges(records: DataFrame, band_height: float = BAND_HEIGHT) -> DataFrame:
    """gid, poly, ring, band, x1, y1, x2, y2 for every edge of every ring of a layer."""
    polys = records.select("gid", F.posexplode("rings").alias("poly", "poly_rings"))
    rings = polys.select("gid", "poly", F.posexplode("poly_rings").alias("ring", "vertices")).where(
        F.size("vertices") >= 2
    )
    closed = F.when(
        F.element_at("vertices", 1) == F.element_at("vertices", -1), F.col("vertices")
    ).otherwise(F.concat("vertices", F.array(F.element_at("vertices", 1))))
    edges = rings.select(
        "gid", "poly", "ring",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(closed) - 1),
                lambda i: F.struct(
                    closed[i - 1][0].alias("x1"), closed[i - 1][1].alias("y1"),
                    closed[i][0].alias("x2"), closed[i][1].alias("y2"),
                ),
            )
        ).alias("e"),
    ).select("gid", "poly", "ring", "e.*")
    lo = F.floor(F.least("y1", "y2") / band_height)
    hi = F.floor(F.greatest("y1", "y2") / band_height)
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def record_cells(records: DataFrame, cell: float = CELL_SIZE) -> DataFrame:
    """gid, cx, cy, box for every grid cell that a record's bounding box touches."""
    return records.select(
        "gid",
        F.explode(F.sequence(F.floor(F.col("min_lon") / cell), F.floor(F.col("max_lon") / cell))).alias("cx"),
        F.sequence(F.floor(F.col("min_lat") / cell), F.floor(F.col("max_lat") / cell)).alias("cys"),
        "min_lon", "min_lat", "max_lon", "max_lat",
    ).select("gid", "cx", F.explode("cys").alias("cy"), "min_lon", "min_lat", "max_lon", "max_lat")


def points_in_polygons(
    points: DataFrame,
    records: DataFrame,
    keys: list[str],
    lon: str = "lon",
    lat: str = "lat",
    band_height: float = BAND_HEIGHT,
    cell: float = CELL_SIZE,
) -> DataFrame:
    """``keys`` + gid for every (point, record) with the point strictly inside the record.

    ``records`` needs gid, rings and the bounding box columns of
    ``load_boundary_layers``.  Points with a NULL coordinate give no row.
    """
    pts = points.select(
        *keys, F.col(lon).cast("double").alias("px"), F.col(lat).cast("double").alias("py")
    ).where(F.col("px").isNotNull() & F.col("py").isNotNull())
    pts = pts.withColumn("cx", F.floor(F.col("px") / cell)).withColumn("cy", F.floor(F.col("py") / cell))
    inside_box = (
        (F.col("px") >= F.col("min_lon")) & (F.col("px") <= F.col("max_lon"))
        & (F.col("py") >= F.col("min_lat")) & (F.col("py") <= F.col("max_lat"))
    )
    candidates = (
        pts.join(record_cells(records, cell), ["cx", "cy"])
        .where(inside_box)
        .select(*keys, "gid", "px", "py", F.floor(F.col("py") / band_height).alias("band"))
    )
    hits = candidates.join(layer_edges(records, band_height), ["gid", "band"])
    x1, y1, x2, y2, px, py = (F.col(c) for c in ("x1", "y1", "x2", "y2", "px", "py"))
    orient = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
    straddles = (y1 > py) != (y2 > py)
    crosses_right = straddles & F.when(y2 > y1, orient > 0).otherwise(orient < 0)
    on_edge = (
        (orient == 0)
        & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
        & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    )
    per_ring = hits.groupBy(*keys, "gid", "poly", "ring").agg(
        (F.sum(crosses_right.cast("int")) % 2 == 1).alias("odd"),
        F.max(on_edge.cast("int")).alias("touch"),
    )
    outer_in = (F.col("ring") == 0) & F.col("odd") & (F.col("touch") == 0)
    hole_hit = (F.col("ring") > 0) & (F.col("odd") | (F.col("touch") == 1))
    per_poly = per_ring.groupBy(*keys, "gid", "poly").agg(
        F.max(outer_in.cast("int")).alias("outer_in"), F.max(hole_hit.cast("int")).alias("hole_hit")
    )
    return (
        per_poly.where((F.col("outer_in") == 1) & (F.col("hole_hit") == 0))
        .select(*keys, F.col("gid").cast("int").alias("gid"))
        .distinct()
    )
