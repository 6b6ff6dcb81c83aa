"""Approximate distinct counts with mergeable theta sketches.

A theta sketch keeps exact hashes until it holds ``2^lg_nom_entries`` of them,
so small counts are exact, and beyond that its relative error is about
``1 / sqrt(2^lg_nom_entries)`` (0.8% at the default, well inside 5%).
Sketches can be stored per edition and merged later without rescanning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscape.operators.controversy import CONTROVERSY_THRESHOLD

LG_NOM_ENTRIES = 14


def approx_distinct(col: Column | str, lg_nom_entries: int = LG_NOM_ENTRIES) -> Column:
    """Estimated number of distinct non-NULL values, as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nom_entries)).cast("bigint")


def approx_wiki_page_counts(stats: DataFrame) -> DataFrame:
    """wiki, num_pages, num_articles estimated from page_stats."""
    return stats.groupBy("wiki").agg(
        approx_distinct("page").alias("num_pages"),
        F.coalesce(approx_distinct(F.when(F.col("ns") == 0, F.col("page"))), F.lit(0)).alias("num_articles"),
    )


def approx_country_anon_edits(anon_edits: DataFrame, article_country: DataFrame) -> DataFrame:
    """country_anon_edits with an estimated num_articles and exact num_revisions."""
    return (
        anon_edits.join(article_country, ["wiki", "page"])
        .groupBy("wiki", F.col("gid").alias("country_gid"), F.col("iso2").alias("editor_iso2"))
        .agg(approx_distinct("page").alias("num_articles"), F.sum("num_revisions").alias("num_revisions"))
    )


def approx_wiki_controversy_counts(scores: DataFrame, threshold: int = CONTROVERSY_THRESHOLD) -> DataFrame:
    """wiki, num_controv_articles estimated over articles scoring at least ``threshold``."""
    return (
        scores.where((F.col("ns") == 0) & (F.col("controversy_score") >= threshold))
        .groupBy("wiki")
        .agg(approx_distinct("page").alias("num_controv_articles"))
    )
