"""The published edition catalog: typed rows, storage names and dump coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscape.functions.text import wiki_name

COUNT_COLUMNS = ["articles", "total", "edits", "admins", "users", "active_users", "images"]


def _number(col: str, kind: str) -> F.Column:
    return F.regexp_replace(F.col(col), ",", "").try_cast(kind)


def typed_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with counts as bigint, depth as double (NULL when unreadable) and ``wiki``."""
    return catalog.dropDuplicates(["code"]).select(
        wiki_name("code").alias("wiki"),
        "code",
        "language",
        "language_local",
        *[_number(c, "bigint").alias(c) for c in COUNT_COLUMNS],
        _number("depth", "double").alias("depth"),
    )


def wiki_catalog_scan(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Catalogued editions that have dump pages, ranked by articles (descending), then code."""
    loaded = pages.select("wiki").distinct()
    rows = typed_catalog(catalog).join(loaded, "wiki", "left_semi")
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("articles"), "code"))
    return rows.select(
        rank.cast("int").alias("rank"), "wiki", "code", "language", "language_local",
        *COUNT_COLUMNS, "depth",
    )


def catalog_vs_loaded(catalog: DataFrame, pages: DataFrame, revisions: DataFrame) -> DataFrame:
    """wiki, code, listed, loaded, pages, revisions, catalog_edits for listed or present editions."""
    listed = typed_catalog(catalog).select("wiki", "code", F.col("edits").alias("catalog_edits"))
    page_counts = pages.groupBy("wiki").agg(F.count_distinct("page_id").alias("pages"))
    rev_counts = revisions.groupBy("wiki").agg(F.count_distinct("rev_id").alias("revisions"))
    present = page_counts.join(rev_counts, "wiki", "full")
    joined = listed.join(present, "wiki", "full")
    return joined.select(
        "wiki",
        "code",
        F.col("code").isNotNull().alias("listed"),
        F.coalesce(F.col("pages") > 0, F.lit(False)).alias("loaded"),
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce("revisions", F.lit(0)).alias("revisions"),
        "catalog_edits",
    )
