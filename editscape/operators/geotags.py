"""Article geotags and the choice of one tag per article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Articles with more earth tags than this get no chosen tag.
MAX_TAGS = 4
#: Only tags on this globe describe places on Earth.
EARTH = "earth"

GEOTAG_COLUMNS = ["wiki", "id", "page", "primary", "lat", "lon", "dim", "type", "name", "country", "region"]


def article_geotags(geo_tags: DataFrame, article_revs: DataFrame) -> DataFrame:
    """Earth tags on pages that have at least one article revision, under short names."""
    article_pages = article_revs.select("wiki", "page").distinct()
    tags = geo_tags.where(F.col("gt_globe") == EARTH).select(
        "wiki",
        F.col("gt_id").alias("id"),
        F.col("gt_page_id").alias("page"),
        F.col("gt_primary").alias("primary"),
        F.col("gt_lat").alias("lat"),
        F.col("gt_lon").alias("lon"),
        F.col("gt_dim").alias("dim"),
        F.col("gt_type").alias("type"),
        F.col("gt_name").alias("name"),
        F.col("gt_country").alias("country"),
        F.col("gt_region").alias("region"),
    )
    return tags.join(article_pages, ["wiki", "page"], "left_semi").select(*GEOTAG_COLUMNS)


def sparse_geotag_pages(tags: DataFrame, max_tags: int = MAX_TAGS) -> DataFrame:
    """wiki, page, num_tags for articles with at most ``max_tags`` earth tags."""
    return (
        tags.groupBy("wiki", "page")
        .agg(F.count(F.lit(1)).alias("num_tags"))
        .where(F.col("num_tags") <= max_tags)
    )


def article_geotag_primary(tags: DataFrame, max_tags: int = MAX_TAGS) -> DataFrame:
    """One tag per article with at most ``max_tags`` tags: lowest-id primary tag, else lowest id.

    A single aggregation per (wiki, page) counts the tags and picks the
    winner with ``min_by``; no sort of whole groups is needed.
    """
    rest = [c for c in GEOTAG_COLUMNS if c not in ("wiki", "page")]
    rank = F.struct((~F.col("primary")).alias("not_primary"), F.col("id"))
    chosen = (
        tags.groupBy("wiki", "page")
        .agg(F.count(F.lit(1)).alias("__n"), F.min_by(F.struct(*rest), rank).alias("__tag"))
        .where(F.col("__n") <= max_tags)
    )
    return chosen.select(*[F.col(f"__tag.{c}").alias(c) if c in rest else F.col(c) for c in GEOTAG_COLUMNS])


#: The chosen-tag rule as DuckDB SQL over ``article_geotags`` (stated result, compared in tests).
ARTICLE_GEOTAG_PRIMARY_SQL = """
SELECT wiki, id, page, "primary", lat, lon, dim, type, name, country, region FROM (
  SELECT *, row_number() OVER (PARTITION BY wiki, page ORDER BY "primary" DESC, id) AS rn,
         count(*) OVER (PARTITION BY wiki, page) AS n
  FROM article_geotags) t
WHERE rn = 1 AND n <= 4
"""
