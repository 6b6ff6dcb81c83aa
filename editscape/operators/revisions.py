"""Revision history, the exported revision rows and their article views.

``revision_history`` is the shared input of revision export and controversy
scoring: one row per distinct dump revision of a known page, in document order
(``seq``).  IP addresses stay in this internal relation only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscape.functions.time import revision_time, revision_year

#: Columns of the stored revisions table (one row per distinct revision).
REVISION_COLUMNS = ["wiki", "ns", "page", "revision", "contributor", "iso2", "timestamp"]


def distinct_pages(pages: DataFrame, *columns: str) -> DataFrame:
    """One row per (wiki, page_id) with the given columns (default wiki, page_id, ns).

    Repeated page rows are exact copies, so a plain ``distinct`` over the
    needed columns is the dedupe: a hash aggregation that collapses copies
    map-side before the shuffle.
    """
    cols = columns or ("wiki", "page_id", "ns")
    return pages.select(*cols).distinct()


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """One row per (wiki, rev_id) of the given columns; repeated revision rows are exact copies.

    Select only the needed columns first: the ``distinct`` is then a hash
    aggregation over them, copies collapse map-side before the shuffle, and
    Parquet reads only those columns (nested fields included).
    """
    return revisions.distinct()


def revision_history(pages: DataFrame, revisions: DataFrame, tasks: int | None = None) -> DataFrame:
    """Flatten dump revisions of known pages into the history relation.

    Columns: wiki, ns, page, seq, revision, contributor, ip, timestamp, sha1.
    An empty hash ('' for hidden text) is NULL.  Revisions of pages without a
    page row are dropped.

    Revisions are brought together by page once, in as many tasks as given (default:
    those of any shuffle); copies are dropped and pages joined there, however many pages there are.
    """
    page_ns = distinct_pages(pages)
    revs = distinct_revisions(
        revisions.select(
            "wiki", "page_id", "seq", "rev_id", "rev_timestamp",
            F.col("contributor.id").alias("contributor_id"), F.col("contributor.ip").alias("ip"), "sha1",
        ).repartition(*[tasks] if tasks else [], "wiki", "page_id")
    )
    return revs.join(page_ns, ["wiki", "page_id"], "inner").select(
        "wiki",
        "ns",
        F.col("page_id").alias("page"),
        "seq",
        F.col("rev_id").alias("revision"),
        F.col("contributor_id").alias("contributor"),
        "ip",
        revision_time("rev_timestamp").alias("timestamp"),
        F.nullif(F.col("sha1"), F.lit("")).alias("sha1"),
    )


def number_texts(history: DataFrame) -> DataFrame:
    """History rows with ``sha1`` replaced by the position of the page's first revision with that text, and ``replaced``.

    Texts are only ever compared within a page, and a small number takes far less room than
    a hash, which can't be compressed. ``replaced`` is the number of the text just before a revision,
    if the page has that text more than once, so that reverts are found without putting pages in order again;
    it holds for whole pages only. Rows that are already together by page are not moved.
    """
    same = Window.partitionBy("wiki", "page", "sha1")
    numbered = history.withColumns(
        {"sha1": F.when(F.col("sha1").isNotNull(), F.min("seq").over(same)), "__shared": F.count("sha1").over(same) > 1}
    )
    before = F.lag(F.when(F.col("__shared"), F.col("sha1"))).over(Window.partitionBy("wiki", "page").orderBy("seq"))
    return numbered.withColumn("replaced", before).drop("__shared")


def revision_times(revisions: DataFrame) -> DataFrame:
    """wiki, rev_id, timestamp and year for each distinct dump revision."""
    revs = distinct_revisions(revisions.select("wiki", "rev_id", "rev_timestamp"))
    ts = revision_time("rev_timestamp")
    return revs.select("wiki", "rev_id", ts.alias("timestamp"), revision_year(ts).alias("year"))


def article_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions of articles (namespace 0), without the namespace column."""
    return revisions.where(F.col("ns") == 0).select("wiki", "page", "revision", "contributor", "iso2", "timestamp")


def article_anon_revisions(article_revs: DataFrame) -> DataFrame:
    """Article revisions with no contributor id: anonymous and hidden editors."""
    return article_revs.where(F.col("contributor").isNull()).select("wiki", "page", "revision", "iso2", "timestamp")


def page_stats(revisions: DataFrame) -> DataFrame:
    """Per page with revisions: earliest timestamp and number of revisions."""
    return revisions.groupBy("wiki", "ns", "page").agg(
        F.min("timestamp").alias("created_at"), F.count(F.lit(1)).alias("num_revisions")
    )


#: The same page statistics over stored revisions, as DuckDB SQL (stated result, compared in tests).
PAGE_STATS_SQL = """
SELECT wiki, ns, page, min("timestamp") AS created_at, count(*) AS num_revisions
FROM revisions GROUP BY wiki, ns, page
"""
