"""Countries compared by who writes about them and how much is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscape.functions.time import revision_time, revision_year
from editscape.operators.revisions import distinct_pages
from editscape.operators.yearly_controversy import PAGE, arrival_year, first_of_years
from editscape.session import stored


def country_shared_editors(reg_edits: DataFrame, article_country: DataFrame) -> DataFrame:
    """gid_a, gid_b, editors_a, editors_b, shared, similarity for countries that a registered editor writes about both.

    Editors are reduced to the set of countries they cover, no longer than the polygon layer, and
    equal sets are counted before any are paired. So the work on pairs depends on how many different
    sets there are, not on how many editors.
    """
    covered = reg_edits.select("wiki", "page", "contributor").join(article_country, PAGE).groupBy("wiki", "contributor", "gid").count()
    sets = covered.groupBy("wiki", "contributor").agg(F.sort_array(F.collect_list("gid")).alias("gids"))
    sets = stored(sets.groupBy("gids").agg(F.count(F.lit(1)).alias("n")), "country-sets")
    editors = sets.select(F.explode("gids").alias("gid"), "n").groupBy("gid").agg(F.sum("n").alias("editors"))
    pairs = sets.select("n", "gids", F.explode("gids").alias("gid_a")).select("n", "gid_a", F.explode(F.filter("gids", lambda gid: gid > F.col("gid_a"))).alias("gid_b"))
    shared = pairs.groupBy("gid_a", "gid_b").agg(F.sum("n").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(editors.select(F.col("gid").alias(f"gid_{side}"), F.col("editors").alias(f"editors_{side}")), f"gid_{side}")
    either = F.col("editors_a") + F.col("editors_b") - F.col("shared")
    return shared.select("gid_a", "gid_b", "editors_a", "editors_b", "shared", (F.col("shared") / either).alias("similarity"))


def country_text_growth(pages: DataFrame, revisions: DataFrame, article_country: DataFrame) -> DataFrame:
    """wiki, gid, year, articles, text_bytes, change: article text about each country at the end of every year.

    ``pages`` and ``revisions`` are the dump tables. An article's length in a year is that of its last
    revision with a known length, in document order, before the first one dated later; years without edits keep
    it. Articles add only what changed in a year to their country, and the changes are summed forward per
    country, so no article is repeated for its quiet years.
    """
    known = distinct_pages(pages)
    rows = revisions.select("wiki", F.col("page_id"), "seq", "rev_id", revision_time("rev_timestamp").alias("timestamp"), "text_bytes").distinct()
    history = rows.join(known, ["wiki", "page_id"]).withColumnRenamed("page_id", "page")
    latest = history.select(F.max(revision_year(F.col("timestamp")))).scalar()
    located = history.where("ns = 0").join(article_country.select(*PAGE).distinct(), PAGE, "left_semi")
    located = stored(located.select(*PAGE, "seq", "timestamp", "text_bytes"), "located-lengths")
    lengths = (
        located.join(first_of_years(located), PAGE)
        .groupBy(*PAGE, arrival_year(F.col("seq")).alias("year"))
        .agg(F.max_by("text_bytes", F.when(F.col("text_bytes").isNotNull(), F.col("seq"))).alias("length"))
    )
    page = Window.partitionBy(*PAGE).orderBy("year")
    kept = F.coalesce(F.last("length", ignorenulls=True).over(page), F.lit(0))
    steps = lengths.withColumns({"length": kept, "new": F.row_number().over(page) == 1})
    steps = steps.withColumn("change", F.col("length") - F.coalesce(F.lag("length").over(page), F.lit(0)))
    area = ["wiki", "gid"]
    changes = steps.join(article_country, PAGE).groupBy(*area, "year").agg(F.count_if("new").alias("new"), F.sum("change").alias("change"))
    years = changes.groupBy(*area).agg(F.min("year").alias("first")).select(*area, F.explode(F.sequence("first", latest)).alias("year"))
    so_far = Window.partitionBy(*area).orderBy("year")
    filled = years.join(changes, [*area, "year"], "left").fillna(0, ["new", "change"])
    return filled.select(*area, "year", F.sum("new").over(so_far).alias("articles"), F.sum("change").over(so_far).alias("text_bytes"), "change")
