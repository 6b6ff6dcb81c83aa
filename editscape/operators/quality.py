"""Key and not-null checks of the stored tables, reported as rows instead of aborting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.operators.revisions import distinct_pages
from editscape.session import task_count

REVISION_REQUIRED = ["ns", "page_id", "rev_id", "rev_timestamp"]
GEOTAG_REQUIRED = ["gt_id", "gt_page_id", "gt_globe", "gt_primary"]


def _violations(rows: DataFrame, relation: str, key1: str, key2: str | None, required: list[str]) -> DataFrame:
    k2 = F.col(key2) if key2 else F.lit(None).cast("bigint")
    keyed = rows.select("wiki", F.col(key1).cast("bigint").alias("key1"), k2.cast("bigint").alias("key2"), *required)
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in required]
    grouped = keyed.groupBy("wiki", "key1", "key2").agg(F.count(F.lit(1)).alias("duplicate"), *nulls)
    kinds = ["duplicate", *[f"null_{c}" for c in required]]
    stacked = grouped.select(
        "wiki", "key1", "key2",
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("occurrences")) for k in kinds])).alias("v"),
    ).select("wiki", "key1", "key2", "v.kind", "v.occurrences")
    bad = F.when(F.col("kind") == "duplicate", F.col("occurrences") > 1).otherwise(F.col("occurrences") > 0)
    return stacked.where(bad).select(F.lit(relation).alias("relation"), "wiki", "kind", "key1", "key2", "occurrences")


def revision_violations(pages: DataFrame, revisions: DataFrame) -> DataFrame:
    """Repeated (wiki, page, revision) keys and missing required values of raw revision rows.

    Nearly every key occurs once, so counting ahead of the shuffle saves nothing and fills the memory of
    its tasks. Rows are brought together by page first, in tasks of a bounded number of rows.
    """
    ns = distinct_pages(pages).select("wiki", "page_id", "ns")
    rows = revisions.select("wiki", "page_id", "rev_id", "rev_timestamp").repartition(task_count(revisions), "wiki", "page_id")
    rows = rows.join(ns, ["wiki", "page_id"], "left")
    return _violations(rows, "stored_revisions", "page_id", "rev_id", REVISION_REQUIRED)


def geotag_violations(parsed_tags: DataFrame) -> DataFrame:
    """Repeated (wiki, gt_id) and missing required values among parsed geotag tuples."""
    return _violations(parsed_tags, "stored_geo_tags", "gt_id", None, GEOTAG_REQUIRED)


def constraint_violations(pages: DataFrame, revisions: DataFrame, parsed_tags: DataFrame) -> DataFrame:
    """relation, wiki, kind, key1, key2, occurrences for every broken key or not-null rule."""
    return revision_violations(pages, revisions).unionByName(geotag_violations(parsed_tags))
