"""Controversy scores of articles as they stood at the end of every year.

A page's history up to year Y ends before its first revision dated later than Y,
so every revision enters the history in one year, its arrival year, and stays.
Revert events need earlier revisions only; an event therefore arrives with its
revision, and the scores of all years follow from one pass over the history: counts per arrival year are
added up to each year instead of scoring every prefix by itself.

Arrival years come from each year's first revision of the page, a list as short as the
number of years. The longest lists kept together are those, too; no page is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscape.functions.time import revision_year
from editscape.operators.controversy import Controversy, weighted_without_top
from editscape.operators.ordered import BLOCK
from editscape.session import stored

PAGE = ["wiki", "page"]


def first_of_years(history: DataFrame) -> DataFrame:
    """wiki, page, firsts: for each year with revisions of the page, its first one in document order."""
    firsts = history.groupBy(*PAGE, revision_year(F.col("timestamp")).alias("year")).agg(F.min("seq").alias("seq"))
    return firsts.where("year is not null").groupBy(*PAGE).agg(F.collect_list(F.struct("year", "seq")).alias("firsts"))


def arrival_year(seq: Column) -> Column:
    """The latest year among a page's revisions up to ``seq``: the first year whose history holds that revision."""
    return F.array_max(F.transform(F.filter("firsts", lambda first: first["seq"] <= seq), lambda first: first["year"]))


def _up_to(counts: Column, year: Column, field: str) -> Column:
    """Sum of a field over the entries of ``counts`` that had arrived by ``year``."""
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda total, one: total + F.when(one["year"] <= year, one[field]).otherwise(0))


def pair_years(history: DataFrame, firsts: DataFrame, block: int = BLOCK) -> DataFrame:
    """wiki, page, year, a, b, n, w: every mutual revert pair at the end of each year in which its page grew."""
    relations = Controversy(history, block)
    events = relations.revert_events.where("reverter != reverted").join(firsts, PAGE)
    there = (F.col("reverter") < F.col("reverted")).cast("bigint")
    pairs = (
        events.groupBy(*PAGE, F.least("reverter", "reverted").alias("a"), F.greatest("reverter", "reverted").alias("b"), arrival_year(F.col("seq")).alias("year"))
        .agg(F.sum(there).alias("there"), F.sum(1 - there).alias("back"))
        .groupBy(*PAGE, "a", "b")
        .agg(F.collect_list(F.struct("year", "there", "back")).alias("reverts"))
        .where("exists(reverts, r -> r.there > 0) and exists(reverts, r -> r.back > 0)")
    )
    pairs = stored(pairs, "mutual-pairs-by-year")
    disputed = pairs.select(*PAGE, F.explode(F.array("a", "b")).alias("editor")).distinct()
    edits = (
        relations.editor_identity.join(disputed, [*PAGE, "editor"], "left_semi")
        .join(firsts, PAGE)
        .groupBy(*PAGE, "editor", arrival_year(F.col("seq")).alias("year"))
        .agg(F.count(F.lit(1)).alias("edits"))
        .groupBy(*PAGE, "editor")
        .agg(F.collect_list(F.struct("year", "edits")).alias("edits"))
    )
    grown = firsts.select(*PAGE, F.array_distinct(F.transform("firsts", lambda first: arrival_year(first["seq"]))).alias("years"))
    by_year = pairs.join(grown, PAGE)
    for side in ("a", "b"):
        by_year = by_year.join(edits.select(*PAGE, F.col("editor").alias(side), F.col("edits").alias(f"{side}_edits")), [*PAGE, side])
    year = F.col("year")
    there, back = _up_to(F.col("reverts"), year, "there"), _up_to(F.col("reverts"), year, "back")
    weight = F.least(_up_to(F.col("a_edits"), year, "edits"), _up_to(F.col("b_edits"), year, "edits"))
    return by_year.withColumn("year", F.explode("years")).where((there > 0) & (back > 0)).select(*PAGE, "year", "a", "b", (there + back).alias("n"), weight.alias("w"))


def yearly_controversy_scores(history: DataFrame, block: int = BLOCK) -> DataFrame:
    """wiki, page, year, controversy_score, change for articles with a score above 0 at the end of a year.

    Rows run to the latest year of the page, years without edits included;
    ``change`` is the difference from the year before.
    """
    articles = history.where("ns = 0")
    firsts = stored(first_of_years(articles), "first-revisions-of-years")
    pairs = stored(pair_years(articles, firsts, block), "pairs-by-year")
    users = pairs.select(*PAGE, "year", F.explode(F.array("a", "b")).alias("editor")).distinct().groupBy(*PAGE, "year").agg(F.count(F.lit(1)).alias("users"))
    scores = pairs.groupBy(*PAGE, "year").agg(weighted_without_top().alias("weighted")).join(users, [*PAGE, "year"])
    page = Window.partitionBy(*PAGE).orderBy("year")
    last = F.array_max(F.transform("firsts", lambda first: first["year"]))
    until = F.coalesce(F.lead("year").over(page) - 1, last)
    filled = scores.join(firsts, PAGE).withColumn("until", until).select(
        *PAGE, F.explode(F.sequence("year", "until")).alias("year"), (F.col("users") * F.col("weighted")).alias("controversy_score")
    )
    change = F.col("controversy_score") - F.coalesce(F.lag("controversy_score").over(page), F.lit(0))
    return filled.withColumn("change", change).where("controversy_score > 0").select(*PAGE, F.col("year").cast("int").alias("year"), "controversy_score", "change")
