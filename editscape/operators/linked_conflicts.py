"""Groups of contested articles that the same editors fight over.

Articles are linked through shared fighters, so groups are the connected
components of a graph that may hold long chains and very active editors. Each
editor ties their articles to the one with the smallest id, which keeps the graph as small
as its input, and ``components`` shortens all paths at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.session import stored


def components(edges: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, node, root: the smallest node that each node of an undirected graph is connected to.

    ``edges`` has ``keys``, ``node`` and ``other``; graphs with different keys are
    apart. Every round ties a node's larger neighbours, then its smaller ones, to the smallest node next
    to it. Trees flatten in a number of rounds that grows with the logarithm of their size, not with the length
    of chains. A round joins on nodes and never gathers a node's neighbours, and is written before the next.
    """

    def tied(edges: DataFrame, name: str) -> DataFrame:
        return stored(edges.where("node != other").select(*keys, F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), name)

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other", *keys).cast("decimal(38,0)"))).first())

    edges = tied(edges, "graph")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(*keys, F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = both.groupBy(*keys, "node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = both.where("other > node").join(smallest, [*keys, "node"])
        edges = tied(larger.select(*keys, F.col("other").alias("node"), F.col("root").alias("other")), "graph-larger")
        smallest = edges.groupBy(*keys, "node").agg(F.min("other").alias("root"))
        smaller = edges.join(smallest, [*keys, "node"])
        edges = tied(smaller.select(*keys, F.col("other").alias("node"), F.col("root").alias("other")).unionByName(smallest.withColumnRenamed("root", "other")), "graph-smaller")
        before, now = now, state(edges)
    roots = edges.select(*keys, F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return edges.withColumnRenamed("other", "root").unionByName(roots)


def linked_conflicts(pairs: DataFrame) -> DataFrame:
    """wiki, page, group_page, group_articles, group_editors for every article in ``pairs``, its mutual revert pairs.

    The hidden editor ('') is someone else on each page: it links no articles
    and counts once per page. Editors appear in no column.
    """
    fighters = stored(pairs.select("wiki", "page", F.explode(F.array("a", "b")).alias("editor")).distinct(), "fighters")
    named = fighters.where("editor != ''")
    first = named.groupBy("wiki", "editor").agg(F.min("page").alias("other"))
    edges = named.join(first, ["wiki", "editor"]).select("wiki", F.col("page").alias("node"), "other")
    groups = components(edges, ["wiki"]).withColumnsRenamed({"node": "page", "root": "group_page"})
    placed = fighters.join(groups, ["wiki", "page"], "left").withColumn("group_page", F.coalesce("group_page", "page"))
    who = F.when(F.col("editor") == "", F.col("page"))
    editors = placed.select("wiki", "group_page", "editor", who.alias("hidden_on")).distinct().groupBy("wiki", "group_page").agg(F.count(F.lit(1)).alias("group_editors"))
    articles = placed.select("wiki", "group_page", "page").distinct()
    sizes = articles.groupBy("wiki", "group_page").agg(F.count(F.lit(1)).alias("group_articles"))
    return articles.join(sizes.join(editors, ["wiki", "group_page"]), ["wiki", "group_page"]).select("wiki", "page", "group_page", "group_articles", "group_editors")
