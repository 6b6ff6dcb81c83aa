"""How many of the editors who started in one year still edit in later years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.functions.numeric import share
from editscape.functions.time import revision_year


def editor_retention(article_revs: DataFrame) -> DataFrame:
    """wiki, cohort, year, editors, active, staying, revisions, staying_share.

    A cohort is the calendar year of an editor's earliest revision; the same id in two
    editions means two editors. Every cohort has a row for each year up to the latest one of
    all editions. ``active`` editors have a revision in that year, ``staying`` ones in that year or later.

    Revisions shrink to one row per editor and year before anything else, and an
    editor's years to one short list, so very active accounts weigh no more than others.
    """
    revisions = article_revs.where("contributor is not null").select("wiki", "contributor", revision_year(F.col("timestamp")).alias("year"))
    yearly = revisions.groupBy("wiki", "contributor", "year").agg(F.count(F.lit(1)).alias("revisions"))
    editors = yearly.groupBy("wiki", "contributor").agg(
        F.min("year").alias("cohort"), F.max("year").alias("last"), F.collect_list(F.struct("year", "revisions")).alias("years")
    )
    cohort = ["wiki", "cohort"]
    flows = editors.select(*cohort, F.inline("years")).groupBy(*cohort, "year").agg(F.count(F.lit(1)).alias("active"), F.sum("revisions").alias("revisions"))
    ends = editors.groupBy(*cohort, "last").agg(F.count(F.lit(1)).alias("n"))
    sizes = ends.groupBy(*cohort).agg(F.sum("n").alias("editors"), F.collect_list(F.struct("last", "n")).alias("ends"))
    latest = revisions.select(F.max("year")).scalar()
    staying = F.aggregate("ends", F.lit(0).cast("bigint"), lambda total, end: total + F.when(end["last"] >= F.col("year"), end["n"]).otherwise(0))
    every = sizes.withColumn("year", F.explode(F.sequence("cohort", latest)))
    return (
        every.select(*cohort, "year", "editors", staying.alias("staying"))
        .join(flows, [*cohort, "year"], "left")
        .select(
            *cohort, "year", "editors", F.coalesce("active", F.lit(0)).alias("active"), "staying",
            F.coalesce("revisions", F.lit(0)).alias("revisions"), share("staying", "editors").alias("staying_share"),
        )
    )
