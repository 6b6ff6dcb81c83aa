"""Loading every edition straight from raw dump files."""

from __future__ import annotations

from functools import cached_property
from types import SimpleNamespace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscape.plans.load import EditionLoadError, build_global_tables_in, load_ranked
from editscape.plans.relations import WikiData
from editscape.plans.store import QUARANTINE, EditionStore
from editscape.sources import dump_files
from editscape.sources.catalog import wiki_catalog_scan


class DumpFileData(WikiData):
    """The relations derived from parsed dump files instead of dump tables."""

    def __init__(self, spark: SparkSession, elements: DataFrame, geotag_lines: DataFrame, catalog: DataFrame, ip_blocks: DataFrame, boundaries: DataFrame):
        tables = SimpleNamespace(
            dump_pages=dump_files.pages_of(elements), geotag_dump=geotag_lines, wiki_catalog=catalog, ip_blocks=ip_blocks, boundaries=boundaries
        )
        super().__init__(spark, inputs=tables)
        self.elements = elements
        self._kept = self.history  # parsed elements are stored already

    @cached_property
    def history(self) -> DataFrame:
        return dump_files.history_of(self.elements)


def _read_up_to_failure(spark: SparkSession, ranked: list[str], histories: DataFrame, geotag_dumps: DataFrame) -> tuple[list[str], str | None, DataFrame, DataFrame]:
    """Read the files of all editions ranked before the first one with a damaged file.

    Returns those editions, what is wrong with the next one, the parsed histories and the geotag dump lines. A
    file that can't be unpacked ends the whole read, so the editions before it are read again.
    """
    files = {kind: {} for kind in ("history", "geotag dump")}
    for kind, listed in zip(files, (histories, geotag_dumps), strict=True):
        for row in listed.where(F.col("wiki").isin(ranked)).collect():
            files[kind].setdefault(row.wiki, []).append(row.path)
    failures = {wiki: f"no {kind} file" for kind in files for wiki in ranked if wiki not in files[kind]}
    while True:
        sound = ranked[: min((ranked.index(wiki) for wiki in failures), default=len(ranked))]
        if not sound:
            raise EditionLoadError(f"nothing was loaded: {ranked[0]} failed: {failures[ranked[0]]}" if ranked else "the catalog lists no edition with dump files")
        paths = [[path for wiki in sound for path in found[wiki]] for found in files.values()]
        try:
            elements, lines = dump_files.read_histories(spark, paths[0]), dump_files.read_geotag_dumps(spark, paths[1])
        except (PySparkException, Py4JJavaError) as error:
            wiki = dump_files.edition_of_failure(error, sound)
            if wiki is None:
                raise
            failures[wiki] = "a dump file can't be read to its end"
            continue
        damaged = dump_files.damaged_histories(elements, histories.where(F.col("wiki").isin(sound))).unionByName(dump_files.damaged_geotag_dumps(lines))
        found = {row.wiki: row.reason for row in damaged.collect()}
        failures |= found
        if not found:
            stopped = ranked[len(sound)] if len(sound) < len(ranked) else None
            return sound, stopped and f"{stopped}: {failures[stopped]}", elements, lines


def load_dump_files(
    store: EditionStore, histories: str, geotag_dumps: str, catalog: str, ip_blocks: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Load all catalogued editions that have dump files, then the global tables, and report what each edition holds.

    ``histories`` and ``geotag_dumps`` are folders of gzip XML and SQL files,
    ``catalog`` is the tab-separated edition list. If an edition has a missing or damaged file or
    breaks a key rule, the editions ranked before it are loaded, no global table is built, and
    ``EditionLoadError`` names it with the reason. Stored relations equal those of a load from dump tables.
    """
    spark = store.spark
    listed = [dump_files.list_files(spark, path) for path in (histories, geotag_dumps)]
    editions = wiki_catalog_scan(dump_files.read_catalog_file(spark, catalog), listed[0].select("wiki").unionByName(listed[1].select("wiki")))
    ranks = {row.wiki: row["rank"] for row in editions.select("wiki", "rank").collect()}
    sound, failure, elements, lines = _read_up_to_failure(spark, sorted(ranks, key=ranks.get), *listed)
    d = DumpFileData(spark, elements, lines, dump_files.read_catalog_file(spark, catalog), ip_blocks, boundaries)
    loaded, broken = load_ranked(d, store, sound)
    if broken or failure:
        raise EditionLoadError(f"loaded {len(loaded)} editions and stopped before {broken or failure}")
    build_global_tables_in(store)
    return edition_report(store, d.inputs.dump_pages, spark.createDataFrame([(ranks[wiki], wiki) for wiki in loaded], "rank int, wiki string"))


def edition_report(store: EditionStore, pages: DataFrame, editions: DataFrame) -> DataFrame:
    """rank, wiki and what is stored for each edition, 0 where it has nothing."""
    one = F.count(F.lit(1))
    counts = {
        "pages": pages.groupBy("wiki").agg(one.alias("pages")),
        "revisions": store.read("stored_revisions").groupBy("wiki").agg(one.alias("revisions"), F.count("iso2").alias("anon_with_country")),
        "geotags": store.read("stored_geo_tags").groupBy("wiki").agg(one.alias("geotags")),
        "bad_tuples": store.read(QUARANTINE).groupBy("wiki").agg(one.alias("bad_tuples")),
        "located_articles": store.read("article_country").groupBy("wiki").agg(F.count_distinct("page").alias("located_articles")),
        "total_score": store.read("page_controversy").groupBy("wiki").agg(F.sum("controversy_score").alias("total_score")),
    }
    for found in counts.values():
        editions = editions.join(found, "wiki", "left")
    columns = ["pages", "revisions", "anon_with_country", "geotags", "bad_tuples", "located_articles", "total_score"]
    return editions.select("rank", "wiki", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in columns])
