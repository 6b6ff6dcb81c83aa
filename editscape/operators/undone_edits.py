"""Revisions that were undone later, per article country and editor country.

A revision is undone when its page has the same text before and after it, but not in it.
Each text that a page had more than once spans the positions from its first to its
last revision; a revision is undone when it lies inside the span of a text other than its
own. Among the spans that began before it, only the one that ends last and the runner-up
matter, the latter where the former is that of its own text. Both are running maxima over the
page, so revisions are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.functions.numeric import share
from editscape.operators.ordered import BLOCK, largest_before
from editscape.session import stored

PAGE = ["wiki", "page"]


def undone_revisions(history: DataFrame, block: int = BLOCK) -> DataFrame:
    """wiki, page, revision, undone for every history row."""
    rows = history.select(*PAGE, "seq", "revision", "sha1")
    text = [*PAGE, "sha1"]
    spans = rows.where("sha1 is not null").groupBy(*text).agg(F.min("seq").alias("seq"), F.max("seq").alias("until")).where("until > seq")
    started = stored(spans.select(*PAGE, "seq", F.struct("until", "sha1").alias("span")), "text-spans")
    ranked = largest_before(started, PAGE, "seq", {"longest": "span"}, block)
    # Of two spans, the one that ends earlier is the runner-up from here on.
    loser = F.when(F.col("longest").isNotNull(), F.least("span.until", "longest.until"))
    marked = stored(rows.join(ranked.select(*PAGE, "seq", "span", loser.alias("loser")), [*PAGE, "seq"], "left"), "spans-in-order")
    found = largest_before(marked, PAGE, "seq", {"longest": "span", "second": "loser"}, block)
    own = F.coalesce(F.col("longest.sha1") == F.col("sha1"), F.lit(False))
    covered = F.when(own, F.col("second")).otherwise(F.col("longest.until")) > F.col("seq")
    return found.select(*PAGE, "revision", F.coalesce(covered, F.lit(False)).alias("undone"))


def country_undone_edits(anon_revisions: DataFrame, history: DataFrame, article_country: DataFrame, block: int = BLOCK) -> DataFrame:
    """wiki, country_gid, editor_iso2, revisions, undone, undone_share of anonymous revisions to located articles."""
    located = article_country.select(*PAGE).distinct()
    undone = undone_revisions(history.where("ns = 0").join(located, PAGE, "left_semi"), block)
    per_article = (
        anon_revisions.join(undone, [*PAGE, "revision"])
        .groupBy(*PAGE, F.col("iso2").alias("editor_iso2"))
        .agg(F.count(F.lit(1)).alias("revisions"), F.count_if("undone").alias("undone"))
    )
    return (
        per_article.join(article_country, PAGE)
        .groupBy("wiki", F.col("gid").alias("country_gid"), "editor_iso2")
        .agg(F.sum("revisions").alias("revisions"), F.sum("undone").alias("undone"))
        .withColumn("undone_share", share("undone", "revisions"))
    )
