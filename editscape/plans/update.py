"""Bringing stored editions up to date from a newer full dump.

Only what changed is worked on: revisions not stored yet are added to the stored ones,
their counts are merged into the page statistics, and scores are computed
again for the pages they touch. All three relations are written first and committed
together, so an update that is interrupted leaves the old state, and repeating an
update changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.operators.controversy import page_controversy
from editscape.operators.geoip import attach_countries
from editscape.operators.revisions import REVISION_COLUMNS, distinct_pages, page_stats
from editscape.plans.store import EditionStore
from editscape.session import new_run_id, stored

PAGE = ["wiki", "page"]
STATE_COLUMNS = ["wiki", "ns", "page", "created_at", "num_revisions", "controversy_score", "new_revisions"]


def update_editions(store: EditionStore, pages: DataFrame, history: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Add a newer dump's revisions to the loaded editions and refresh the pages they touch.

    ``pages`` and ``history`` are those of the whole newer dump; editions that
    are not loaded are left out. Returns the stored state of every page of the dump with the number of
    revisions that were new: null and 0 for a page without any revision.
    """
    loaded = [row.wiki for row in store.current().where("relation = 'stored_revisions'").select("wiki").collect()]
    known = F.col("wiki").isin(loaded)
    pages, history = distinct_pages(pages.where(known)), history.where(known)
    rows = history.select("wiki", "ns", "page", "revision", "contributor", "ip", "timestamp")
    new = stored(rows.join(store.read("stored_revisions").select("wiki", "page", "revision"), ["wiki", "page", "revision"], "left_anti"), "new-revisions")
    scores = store.read("page_controversy")
    unscored = pages.select("wiki", F.col("page_id").alias("page")).join(scores, PAGE, "left_anti")
    touched = stored(new.select(*PAGE).unionByName(unscored).distinct(), "touched-pages")
    wikis = [row.wiki for row in touched.select("wiki").distinct().collect()]
    if wikis:
        fresh = page_controversy(
            pages.join(touched.withColumnRenamed("page", "page_id"), ["wiki", "page_id"], "left_semi"),
            stored(history.join(touched, PAGE, "left_semi").select(*PAGE, "seq", "revision", "contributor", "ip", "sha1"), "touched-histories"),
        )
        stats = store.read("page_stats").unionByName(page_stats(new)).groupBy("wiki", "ns", "page")
        run = new_run_id()
        store.commit(
            store.write("stored_revisions", attach_countries(new, ip_blocks).select(*REVISION_COLUMNS), wikis, run, adds=True),
            store.write("page_stats", stats.agg(F.min("created_at").alias("created_at"), F.sum("num_revisions").alias("num_revisions")), wikis, run),
            store.write("page_controversy", scores.join(touched, PAGE, "left_anti").select(*scores.columns).unionByName(fresh), wikis, run),
        )
    added = new.groupBy(*PAGE).agg(F.count(F.lit(1)).alias("new_revisions"))
    return (
        pages.select("wiki", "ns", F.col("page_id").alias("page"))
        .join(store.read("page_stats").drop("ns"), PAGE, "left")
        .join(store.read("page_controversy").drop("ns"), PAGE, "left")
        .join(added, PAGE, "left")
        .fillna(0, ["num_revisions", "controversy_score", "new_revisions"])
        .select(*STATE_COLUMNS)
    )
