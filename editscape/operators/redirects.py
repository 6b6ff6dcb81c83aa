"""Following redirects to the articles that they finally lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.session import stored

PAGE = ["wiki", "page"]


def redirect_ends(pages: DataFrame) -> DataFrame:
    """wiki, page, article, steps for every redirect whose chain ends at an article.

    A redirect leads to the page with the title before its first ``#``, the
    smallest id if several have it. Every round doubles how far each redirect is followed, so the
    number of rounds grows with the logarithm of the longest chain. Chains that end at a
    missing title or another namespace, and circles, give no row: what is still open after
    as many steps as there are redirects goes round in circles.
    """
    known = stored(pages.select("wiki", F.col("page_id").alias("page"), "ns", "title", "redirect").distinct(), "pages")
    titles = known.groupBy("wiki", "title").agg(F.min(F.struct("page", "ns", "redirect")).alias("target"))
    title = F.substring_index("redirect", "#", 1)
    links = known.where("redirect is not null").select(*PAGE, title.alias("title")).join(titles, ["wiki", "title"])
    follows = F.col("target.redirect").isNotNull()
    is_end = follows | (F.col("target.ns") == 0)
    links = stored(links.where(is_end).select(*PAGE, F.col("target.page").alias("to"), follows.alias("open"), F.lit(1).cast("bigint").alias("steps")), "redirects")
    count, reach = links.count(), 1
    while reach <= count and not links.where("open").isEmpty():
        onward = links.select("wiki", F.col("page").alias("to"), F.col("to").alias("next"), F.col("open").alias("still"), F.col("steps").alias("more"))
        # A redirect that leads to one without a row can't reach an article either.
        followed = links.where("open").join(onward, ["wiki", "to"]).select(*PAGE, F.col("next").alias("to"), F.col("still").alias("open"), (F.col("steps") + F.col("more")).alias("steps"))
        links = stored(links.where("not open").unionByName(followed), "redirects")
        reach *= 2
    return links.where("not open").select(*PAGE, F.col("to").alias("article"), F.col("steps").cast("int").alias("steps"))


def merge_redirects(pages: DataFrame, stats: DataFrame) -> DataFrame:
    """Articles with the revisions of all redirects that lead to them.

    ``stats`` is ``page_stats``. Returns wiki, page, title, redirects,
    longest_chain, own_revisions, all_revisions and created_at, the earliest revision of them all.
    """
    stats = stats.select(*PAGE, "created_at", "num_revisions")
    added = (
        redirect_ends(pages)
        .join(stats, PAGE, "left")
        .groupBy("wiki", F.col("article").alias("page"))
        .agg(
            F.count(F.lit(1)).alias("redirects"), F.max("steps").alias("longest_chain"),
            F.sum("num_revisions").alias("added"), F.min("created_at").alias("added_at"),
        )
    )
    articles = pages.where("ns = 0 and redirect is null").select("wiki", F.col("page_id").alias("page"), "title").distinct()
    own, more = (F.coalesce(name, F.lit(0)) for name in ("num_revisions", "added"))
    return articles.join(stats, PAGE, "left").join(added, PAGE, "left").select(
        *PAGE, "title", F.coalesce("redirects", F.lit(0)).alias("redirects"), F.coalesce("longest_chain", F.lit(0)).alias("longest_chain"),
        own.alias("own_revisions"), (own + more).alias("all_revisions"), F.least("created_at", "added_at").alias("created_at"),
    )
