"""Geotag parsing, tag choice and point-in-polygon placement."""

from __future__ import annotations

import math
import random

from editscape.operators.geotags import article_geotag_primary
from editscape.operators.spatial import points_in_polygons
from editscape.sources.boundaries import country_code_patches, load_boundary_layers
from editscape.sources.geotag_dump import geotag_tuple_quarantine, load_geotags

LAYER_SCHEMA = (
    "layer string, gid int, name string, iso_a2 string, iso_a3 string, region_code string, "
    "rings array<array<array<array<double>>>>"
)


def _square(x0, y0, x1, y1):
    return [[float(x0), float(y0)], [float(x1), float(y0)], [float(x1), float(y1)], [float(x0), float(y1)], [float(x0), float(y0)]]


def _inside_ring(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def test_square_with_hole(spark):
    rings = [[_square(0, 0, 10, 10), _square(4, 4, 6, 6)]]
    layer = load_boundary_layers(spark.createDataFrame([("countries", 1, "X", "XX", "XXX", None, rings)], LAYER_SCHEMA), country_code_patches(spark))
    points = [(2, 2), (2, 4), (5, 5), (0, 5), (10, 10), (4, 5), (11, 5), (5, 4), (3, 3), (None, 3)]
    df = spark.createDataFrame(
        [(i, None if x is None else float(x), float(y)) for i, (x, y) in enumerate(points)], "id int, lon double, lat double"
    )
    got = sorted(r.id for r in points_in_polygons(df, layer, ["id"]).collect())
    assert got == [0, 1, 8]


def test_random_points_match_ray_casting(spark):
    rng = random.Random(11)
    radius = [8 if k % 2 == 0 else 3.2 for k in range(10)]
    star = [[10 + radius[k] * math.cos(k * 0.628), 10 + radius[k] * math.sin(k * 0.628)] for k in range(10)]
    star.append(star[0])
    records = [("countries", 1, "Star", "SS", "SSS", None, [[star]]),
               ("countries", 2, "Box", "BB", "BBB", None, [[_square(5, 5, 15, 15)], [_square(20, 0, 22, 2)]])]
    layer = load_boundary_layers(spark.createDataFrame(records, LAYER_SCHEMA), country_code_patches(spark))
    pts = [(i, rng.uniform(-1, 25), rng.uniform(-1, 21)) for i in range(400)]
    got = {(r.id, r.gid) for r in points_in_polygons(spark.createDataFrame(pts, "id int, lon double, lat double"), layer, ["id"]).collect()}
    want = set()
    for i, x, y in pts:
        if _inside_ring(star, x, y):
            want.add((i, 1))
        if 5 < x < 15 and 5 < y < 15 or 20 < x < 22 and 0 < y < 2:
            want.add((i, 2))
    assert got == want


def test_country_code_patches(spark):
    rows = [("countries", 1, "France", "-99", "-99", None, [[_square(0, 0, 1, 1)]]),
            ("countries", 2, "Norway", "-99", "-99", None, [[_square(0, 0, 1, 1)]]),
            ("provinces", 3, "France", "-99", "-99", "FR-01", [[_square(0, 0, 1, 1)]])]
    layers = load_boundary_layers(spark.createDataFrame(rows, LAYER_SCHEMA), country_code_patches(spark))
    got = {(r.layer, r.gid): (r.iso_a2, r.iso_a3, r.num_vertices, r.max_lon) for r in layers.collect()}
    assert got == {("countries", 1): ("FR", "FRA", 5, 1.0), ("countries", 2): ("NO", "NOT", 5, 1.0), ("provinces", 3): ("-99", "-99", 5, 1.0)}


def test_geotag_dump_parsing(spark):
    lines = [
        b"-- MySQL dump",
        b"INSERT INTO `geo_tags` VALUES (1,10,'earth',1,1.5,-2.25,NULL,'NULL','a (b), c',NULL,''),(2,10,'earth',0,NULL,NULL,5,'x','O\\'B','NA',NULL);",
        b"INSERT INTO `geo_tags` VALUES (3,11,'earth',0,1,2,NULL,NULL,'x\xffy),(z);',NULL,NULL),(4,11,'earth',2,1,2,NULL,NULL,NULL,NULL,NULL),(5,11,'earth',0,1234.5,2,NULL,NULL,NULL,NULL,NULL),(6,11,'earth',1,1,2,NULL,NULL,NULL,NULL);",
        b"INSERT INTO `geo_tags` VALUES (1,10,'earth',1,1.5,-2.25,NULL,'NULL','a (b), c',NULL,'');",
    ]
    dump = spark.createDataFrame([("w", i, bytearray(b)) for i, b in enumerate(lines)], "wiki string, line_no bigint, line binary")
    tags = {r.gt_id: r for r in load_geotags(dump).collect()}
    assert sorted(tags) == [1, 2, 3]
    assert tags[1].gt_type == "NULL" and tags[1].gt_name == "a (b), c" and tags[1].gt_region == "" and tags[1].gt_primary
    assert tags[2].gt_name == "O'B" and tags[2].gt_lat is None and tags[2].gt_dim == 5 and tags[2].gt_country == "NA"
    assert tags[3].gt_name == "xy),(z);"
    bad = {(r.line_no, r.position): r.reason for r in geotag_tuple_quarantine(dump).collect()}
    assert bad == {(2, 2): "gt_primary", (2, 3): "gt_lat", (2, 4): "field_count"}


def test_tag_choice(spark):
    def tag(page, i, primary):
        return ("w", i, page, primary, None, None, None, None, None, None, None)

    rows = [tag(1, 1, False), tag(1, 2, True), tag(2, 3, False), tag(2, 4, False), tag(3, 5, True), tag(3, 6, True)]
    rows += [tag(4, 10 + k, k == 2) for k in range(5)]
    schema = ("wiki string, id bigint, page bigint, primary boolean, lat decimal(11,8), lon decimal(11,8), dim int, "
              "type string, name string, country string, region string")
    chosen = {r.page: r.id for r in article_geotag_primary(spark.createDataFrame(rows, schema)).collect()}
    assert chosen == {1: 2, 2: 3, 3: 5}


def test_geotag_tuples_keep_empty_fields(spark):
    from editscape.sources.geotag_dump import classify_tuples, geotag_tuples

    good = "1,2,'earth',1,10.5,20.5,NULL,'city','A, (b)','DE',''"
    tuples = [good, good.replace("10.5", ""), good + ",", good.replace(",NULL", "")]
    line = "INSERT INTO `geo_tags` VALUES " + ",".join(f"({t})" for t in tuples) + ";"
    dump = spark.createDataFrame([("w", 1, bytearray(line.encode()))], "wiki string, line_no long, line binary")
    reasons = [r.reason for r in classify_tuples(geotag_tuples(dump)).orderBy("position").collect()]
    assert reasons == [None, "gt_lat", "field_count", "field_count"]


def test_geotag_tuples_are_cut_into_fields_once(spark):
    """The typed fields of a tuple share one cut; repeating it for each use took most of a load's time."""
    from editscape.sources.geotag_dump import FIELD_PATTERN, parsed_geotags

    dump = spark.range(1).selectExpr("string(id) AS wiki", "id AS line_no", "binary(string(id)) AS line")
    plan = parsed_geotags(dump)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(FIELD_PATTERN) == 1
