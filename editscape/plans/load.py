"""Loading editions into the store and building the cross-edition tables.

The polygon layers are stored first, once, as four tables. An edition load
stores eight relations: revisions with editor countries (via
the gzip CSV export and its positional reader), page statistics, geotags,
article geotags, chosen tags, country and province placement, and page
controversy scores; geotag tuples that could not be read are stored beside them.
All editions of a run are computed together: each
relation is one Spark job over every selected edition, written partitioned
by edition, so the work spreads over the cluster instead of running edition
after edition.  Validation runs first, over all editions at once; the load
keeps catalog order semantics by loading only the editions ranked before the
first failing one.
"""

from __future__ import annotations

import itertools
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscape.functions.numeric import size_pretty
from editscape.operators import controversy as contro
from editscape.operators import geotags, rollups, spatial
from editscape.operators.revisions import article_revisions, page_stats
from editscape.plans.relations import WikiData
from editscape.plans.store import EDITION_RELATIONS, QUARANTINE, EditionStore
from editscape.session import new_run_id, scratch_path
from editscape.sources import csv_io
from editscape.sources.boundaries import LAYERS
from editscape.sources.catalog import wiki_catalog_scan
from editscape.sources.geotag_dump import geotag_tuple_quarantine

#: Global tables built after all editions are stored, in build order.
GLOBAL_TABLES = ["article_reg_edits", "article_anon_edits", "country_anon_edits", "page_years", "wiki_stats"]


class EditionLoadError(RuntimeError):
    """An edition broke a key or not-null rule of the stored tables."""


def store_for(spark: SparkSession, name: str = "store") -> EditionStore:
    """A fresh store under the session's shared checkpoint folder."""
    return EditionStore(spark, scratch_path(spark, "editscape", f"{name}-{new_run_id()}"))


# validation -------------------------------------------------------------------------------
def failing_revisions(d: WikiData) -> DataFrame:
    """wiki, reason for editions whose revision rows would break a key or not-null rule."""
    needed = F.col("ns").isNull() | F.col("page").isNull() | F.col("revision").isNull() | F.col("timestamp").isNull()
    return (
        d.history.groupBy("wiki", "page", "revision")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(needed).alias("nulls"))
        .where((F.col("n") > 1) | (F.col("nulls") > 0))
        .select("wiki", F.lit("stored_revisions").alias("reason"))
        .distinct()
    )


def conflicting_geotags(d: WikiData) -> DataFrame:
    """wiki, gt_id of geotags that a dump gives more than once with different values."""
    return d.geo_tags.groupBy("wiki", "gt_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")


def failing_editions(d: WikiData) -> DataFrame:
    """wiki, reason for editions whose stored rows would break a key or not-null rule."""
    tags = conflicting_geotags(d).select("wiki", F.lit("stored_geo_tags").alias("reason"))
    return failing_revisions(d).unionByName(tags).distinct()


def store_layers(d: WikiData, store: EditionStore) -> None:
    """Store the polygon layers as four tables, unless the store has them."""
    for name in LAYERS:
        if not store.has_global(name):
            store.replace_global(name, d.layer(name))


# one batch of editions -------------------------------------------------------------------
def _load_batch(d: WikiData, store: EditionStore, wikis: list[str]) -> DataFrame:
    """Store the eight relations for ``wikis``; returns (wiki, relation, rows)."""
    spark = d.spark
    run = new_run_id()
    selected = F.col("wiki").isin(wikis)
    results = []

    csv_path = f"{store.root}/_exports/revisions/run={run}"
    csv_io.write_revisions_csv(d.revisions.where(selected), csv_path)
    results.append(store.replace("stored_revisions", csv_io.read_revisions_csv(spark, csv_path), wikis, run, gathered=True))
    revisions = store.read("stored_revisions").where(selected)
    results.append(store.replace("page_stats", page_stats(revisions), wikis, run))
    results.append(store.replace("stored_geo_tags", d.geo_tags.where(selected), wikis, run))
    store.replace(QUARANTINE, geotag_tuple_quarantine(d.keep_geotag_tuples().where(selected)), wikis, run)

    tags = geotags.article_geotags(store.read("stored_geo_tags").where(selected), article_revisions(revisions))
    results.append(store.replace("article_geotags", tags, wikis, run))
    chosen = geotags.article_geotag_primary(store.read("article_geotags").where(selected))
    results.append(store.replace("article_geotag_primary", chosen, wikis, run))
    primary = store.read("article_geotag_primary").where(selected)
    store_layers(d, store)
    for relation, layer_name in (("article_country", "countries"), ("article_province", "provinces")):
        placed = spatial.points_in_polygons(primary, store.read_global(layer_name), ["wiki", "page"])
        results.append(store.replace(relation, placed, wikis, run))

    scores_path = f"{store.root}/_exports/controversy/run={run}"
    history = d.keep_history().where(selected)
    csv_io.write_scores_csv(contro.page_controversy(d.inputs.dump_pages.where(selected), history), scores_path)
    results.append(store.replace("page_controversy", csv_io.read_scores_csv(spark, scores_path), wikis, run, gathered=True))
    store.mark_done(wikis, run)

    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("wiki", "relation", "rows")


def load_editions(d: WikiData, store: EditionStore, wikis: list[str]) -> DataFrame:
    """Validate and load the given editions; raises ``EditionLoadError`` if any fails validation."""
    d.keep_history()
    d.keep_geotag_tuples()
    bad = failing_editions(d).where(F.col("wiki").isin(wikis)).collect()
    if bad:
        raise EditionLoadError(f"editions break stored-table constraints: {sorted({(r.wiki, r.reason) for r in bad})}")
    return _load_batch(d, store, wikis)


def catalog_editions(d: WikiData) -> list[str]:
    """Edition names of the catalog that have dumps, in rank order (one name per edition)."""
    ranked = wiki_catalog_scan(d.inputs.wiki_catalog, d.inputs.dump_pages)
    return [r.wiki for r in ranked.orderBy("rank").select("wiki").collect()]


def default_edition(d: WikiData) -> str:
    """The top-ranked catalogued edition with dumps."""
    return catalog_editions(d)[0]


# global tables ---------------------------------------------------------------------------
def global_tables(store: EditionStore) -> dict[str, DataFrame]:
    """The five cross-edition tables over every stored edition."""
    spark = store.spark
    revisions = store.read("stored_revisions")
    articles = article_revisions(revisions)
    anon = rollups.article_anon_edits(articles)
    stats = store.read("page_stats")
    return {
        "article_reg_edits": rollups.article_reg_edits(articles),
        "article_anon_edits": anon,
        "country_anon_edits": rollups.country_anon_edits(anon, store.read("article_country")),
        "page_years": rollups.page_years(stats),
        "wiki_stats": wiki_stats_from_store(store),
    }


def build_global_tables_in(store: EditionStore) -> DataFrame:
    """Rebuild and store the five cross-edition tables in full; returns (relation, rows)."""
    parts = [store.replace_global(name, df) for name, df in global_tables(store).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_ranked(d: WikiData, store: EditionStore, ranked: list[str], skip_completed: bool = False) -> tuple[list[str], str | None]:
    """Load editions in the order given up to the first failing one; returns those loaded and why the next failed."""
    d.keep_history()
    d.keep_geotag_tuples()
    failing = {r.wiki: r.reason for r in failing_editions(d).collect()}
    loadable = list(itertools.takewhile(lambda wiki: wiki not in failing, ranked))
    done = set(store.completed_editions()) if skip_completed else set()
    todo = [wiki for wiki in loadable if wiki not in done]
    if todo:
        _load_batch(d, store, todo)
    stopped = ranked[len(loadable)] if len(loadable) < len(ranked) else None
    return loadable, stopped and f"{stopped}: its {failing[stopped]} break a key or not-null rule"


def load_all_editions_into(d: WikiData, store: EditionStore, skip_completed: bool = False) -> DataFrame:
    """Load catalogued editions in rank order up to the first failing one, then the global tables.

    Returns (wiki, relation, rows): the per-edition rows of every loaded
    edition and, when all editions loaded, one row per global table with wiki NULL.
    """
    loaded, failure = load_ranked(d, store, catalog_editions(d), skip_completed)
    current = store.current().where(F.col("relation").isin(EDITION_RELATIONS) & F.col("wiki").isin(loaded))
    edition_rows = current.select("wiki", "relation", "rows")
    if failure:
        warnings.warn(f"the load stopped before {failure}", stacklevel=2)
        return edition_rows
    globals_ = build_global_tables_in(store).select(F.lit(None).cast("string").alias("wiki"), "relation", "rows")
    return edition_rows.unionByName(globals_)


# storage reports -------------------------------------------------------------------------
def wiki_storage_size_from_store(store: EditionStore) -> DataFrame:
    """wiki, bytes, size: stored bytes per loaded edition over all its relations."""
    inv = store.file_inventory()
    per_wiki = inv.groupBy("wiki").agg(F.sum("file_size").alias("bytes"))
    loaded = store.current().select("wiki").distinct()
    return loaded.join(per_wiki, "wiki", "left").select(
        "wiki", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"), size_pretty(F.coalesce("bytes", F.lit(0))).alias("size")
    )


def wiki_table_sizes_from_store(store: EditionStore) -> DataFrame:
    """relname, num_wikis, reltuples, size for each stored per-edition relation."""
    current = store.current().where(F.col("relation").isin(EDITION_RELATIONS))
    counts = current.groupBy("relation").agg(
        F.count_if(F.col("rows") > 0).alias("num_wikis"), F.sum("rows").alias("reltuples")
    )
    sizes = store.file_inventory().groupBy("relation").agg(F.sum("file_size").alias("bytes"))
    return counts.join(sizes, "relation", "left").select(
        F.col("relation").alias("relname"),
        "num_wikis",
        F.col("reltuples").cast("bigint").alias("reltuples"),
        size_pretty(F.coalesce("bytes", F.lit(0))).alias("size"),
    )


def wiki_stats_from_store(store: EditionStore, threshold: int = contro.CONTROVERSY_THRESHOLD) -> DataFrame:
    """wiki, size, num_pages, num_articles, num_gt_articles, share_gt_articles, num_controv_articles, share_controv_articles."""
    sizes = wiki_storage_size_from_store(store).select("wiki", "size")
    pages = rollups.wiki_page_counts(store.read("page_stats"))
    gt = rollups.wiki_geotag_counts(store.read("article_geotag_primary"))
    controv = rollups.wiki_controversy_counts(store.read("page_controversy"), threshold)
    out = sizes.join(pages, "wiki").join(gt, "wiki", "left").join(controv, "wiki", "left")
    return out.select(
        "wiki", "size", "num_pages", "num_articles",
        "num_gt_articles",
        F.when(F.col("num_articles") > 0, F.col("num_gt_articles") / F.col("num_articles")).alias("share_gt_articles"),
        "num_controv_articles",
        F.when(F.col("num_articles") > 0, F.col("num_controv_articles") / F.col("num_articles")).alias("share_controv_articles"),
    ).orderBy("wiki")
