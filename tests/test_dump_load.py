"""Loading raw dump files, updating loaded editions, and the store beneath them. All dumps are made up for the tests."""

from __future__ import annotations

import gzip
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from editscape.operators.controversy import page_controversy
from editscape.operators.revisions import page_stats
from editscape.plans import load
from editscape.plans.dump_load import load_dump_files
from editscape.plans.load import EditionLoadError, store_for
from editscape.plans.relations import WikiData
from editscape.plans.update import update_editions
from editscape.sources.csv_io import read_revisions_csv, read_scores_csv, write_revisions_csv, write_scores_csv
from editscape.sources.geotag_dump import geotag_tuple_quarantine

NAMESPACE = "http://www.mediawiki.org/xml/export-0.10/"


def revision(number: int, text: str, who: str) -> str:
    return f"<revision>\n<id>{number}</id><timestamp>2010-01-{number % 28 + 1:02d}T00:00:00Z</timestamp><contributor>{who}</contributor><sha1>{text}</sha1></revision>"


def history(pages: dict[int, list[str]], ns: int = 0) -> str:
    body = "".join(f"<page><title>P &amp; {page}</title><ns>{ns}</ns><id>{page}</id>{''.join(found)}</page>\n" for page, found in pages.items())
    return f'<mediawiki xmlns="{NAMESPACE}"><siteinfo><base>x</base></siteinfo>\n{body}</mediawiki>'


def user(number: int) -> str:
    return f"<username>U{number}</username><id>{number}</id>"


#: A war among users 1, 2 and 3 that scores 6, an edit from a known address, and a page without revisions.
WAR = [revision(k, "s", user(who)) for k, who in enumerate((1, 1, 2, 1, 2, 3, 2), 1)] + [revision(9, "", "<ip>10.1.2.3</ip>")]
TAG = "(%d,%d,'earth',1,5.00000000,5.00000000,NULL,NULL,'a),(b\\'',NULL,NULL)"
INSERT = "INSERT INTO `geo_tags` VALUES "


@pytest.fixture
def dump(tmp_path):
    """Dump files of three editions; ``write(kind, wiki, text)`` replaces one."""
    def write(kind: str, wiki: str, text: str | bytes | None, cut: int | None = None) -> None:
        path = tmp_path / kind / f"wiki={wiki}" / "dump.gz"
        path.parent.mkdir(parents=True, exist_ok=True)
        if text is None:
            path.unlink()
        else:
            path.write_bytes(gzip.compress(text.encode())[:cut])

    for wiki in ("aawiki", "b_bwiki", "ccwiki"):
        write("histories", wiki, history({7: WAR, 8: []}))
        write("geotags", wiki, f"-- comment\n{INSERT}{TAG % (1, 7)},(2,7,'earth',5,0,0,1,1,1,1,1);\n" if wiki != "ccwiki" else "")
    lines = ["language\tlanguage_local\tcode\tarticles\ttotal\tedits\tadmins\tusers\tactive_users\timages\tdepth"]
    lines += [f"L\t\"l\t{code}\t{articles}\t1\t1\t1\t1\t1\t1\t——" for code, articles in (("aa", "1,000"), ("b-b", "2,000"), ("cc", "30"), ("none", "5"))]
    (tmp_path / "catalog.tsv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return write


def load_files(spark, folder, name="dump-test"):
    square = [[[[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]]]]
    boundaries = spark.createDataFrame(
        [(layer, 1, "Square", "SQ", "SQU", None, square) for layer in ("countries", "provinces")],
        "layer string, gid int, name string, iso_a2 string, iso_a3 string, region_code string, rings array<array<array<array<double>>>>",
    )
    blocks = spark.createDataFrame([("10.0.0.0/8", "TT")], "network string, iso2 string")
    store = store_for(spark, name)
    return store, lambda: load_dump_files(store, str(folder / "histories"), str(folder / "geotags"), str(folder / "catalog.tsv"), blocks, boundaries)


@pytest.mark.parametrize(
    ("kind", "text", "reason"),
    [
        ("histories", None, "no history file"),
        ("geotags", None, "no geotag dump file"),
        ("histories", history({7: WAR}).removesuffix("</mediawiki>"), "truncated history"),
        ("histories", history({7: WAR}).replace("<id>4</id>", "<id>4<id>"), "malformed history"),
        ("geotags", INSERT + TAG % (1, 7) + ",(2,7,'ea", "truncated geotag dump"),
        ("geotags", f"{INSERT}{TAG % (1, 7)},{TAG % (1, 8)};\n", "stored_geo_tags"),
    ],
)
def test_damaged_file_is_named(spark, dump, tmp_path, kind, text, reason):
    dump(kind, "b_bwiki", text)
    store, run = load_files(spark, tmp_path)
    with pytest.raises(EditionLoadError, match=f"b_bwiki.*{reason}"):
        run()
    assert store.completed_editions() == []


def relations(spark):
    """Pages and history in which page 1 grows at its front and end, page 2 is new and page 3 stays."""
    rows = [(1, 5, 10, "a", "s", 1), (1, 6, 11, "b", "s", 0), (1, 7, 12, "a", "s", 0), (1, 8, 13, "b", "s", 0), (1, 9, 14, "c", "s", 1), (1, 12, 15, "b", "s", 1)]
    rows += [(2, 1, 20, "x", "t", 1), (3, 1, 30, "y", "u", 0)]
    table = spark.createDataFrame(rows, "page long, seq long, revision long, ip string, sha1 string, new int").selectExpr(
        "'w' as wiki", "0 as ns", "page", "seq", "revision", "cast(null as long) as contributor", "ip",
        "timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(cast(seq as int)) as timestamp", "sha1", "new",
    )
    return spark.createDataFrame([("w", page, 0) for page in (1, 2, 3, 4)], "wiki string, page_id long, ns int"), table


def test_update_equals_full_load_and_repeats_change_nothing(spark):
    pages, history = relations(spark)
    old, history = history.where("new = 0").drop("new"), history.drop("new")
    blocks = spark.createDataFrame([("10.0.0.0/8", "TT")], "network string, iso2 string")
    columns = ["wiki", "ns", "page", "revision", "contributor", F.lit(None).cast("string").alias("iso2"), "timestamp"]
    store = store_for(spark, "update-test")
    for name, rows in (("stored_revisions", old.select(*columns)), ("page_stats", page_stats(old)), ("page_controversy", page_controversy(pages.where("page_id < 4"), old))):
        store.replace(name, rows, ["w"])
    found = {r.page: (r.num_revisions, r.controversy_score, r.new_revisions) for r in update_editions(store, pages, history, blocks).collect()}
    scores = {r.page: r.controversy_score for r in page_controversy(pages, history).collect()}
    assert found == {1: (6, scores[1], 3), 2: (1, 0, 1), 3: (1, 0, 0), 4: (0, 0, 0)}

    def state():
        names = ("stored_revisions", "page_stats", "page_controversy")
        return [sorted(map(tuple, store.read(name).collect()), key=repr) for name in names]

    full = [history.select(*columns), page_stats(history), page_controversy(pages, history)]
    assert state() == [sorted(map(tuple, rows.select(store.read(name).columns).collect()), key=repr) for name, rows in zip(("stored_revisions", "page_stats", "page_controversy"), full, strict=True)]
    before, runs = state(), store.commits().count()
    assert {r.new_revisions for r in update_editions(store, pages, history, blocks).collect()} == {0}
    assert state() == before and store.commits().count() == runs


def test_reopened_store_reads_relations_without_rows(spark):
    store = store_for(spark, "reopened")
    store.replace("page_stats", spark.createDataFrame([], "wiki string, page long, created_at timestamp_ntz"), ["w"])
    found = type(store)(spark, store.root).read("page_stats")
    assert found.dtypes == [("wiki", "string"), ("page", "bigint"), ("created_at", "timestamp_ntz")] and found.count() == 0


def test_reports_of_a_store(spark):
    """Two editions with known rows: sizes come from the files, everything else by hand."""
    store = store_for(spark, "reports")
    one = {
        "page_stats": ("ns int, page long", [("a", 0, 1), ("a", 0, 2), ("a", 1, 3), ("b", 0, 1)]),
        "article_geotag_primary": ("page long", [("a", 1)]),
        "page_controversy": ("ns int, page long, controversy_score long", [("a", 0, 1, 1000), ("a", 0, 2, 999), ("b", 0, 1, 0)]),
    }
    for name, (schema, rows) in one.items():
        store.replace(name, spark.createDataFrame(rows, f"wiki string, {schema}"), ["a", "b"])
    stats = {r.wiki: tuple(r)[2:] for r in load.wiki_stats_from_store(store).collect()}
    assert stats == {"a": (3, 2, 1, 0.5, 1, 0.5), "b": (1, 1, None, None, None, None)}
    sizes = {r.relname: (r.num_wikis, r.reltuples) for r in load.wiki_table_sizes_from_store(store).collect()}
    assert sizes == {"page_stats": (2, 4), "article_geotag_primary": (1, 1), "page_controversy": (2, 3)}
    stored = {wiki: 0 for wiki in "ab"}
    for folder, _, files in os.walk(store.root.removeprefix("file:")):
        if "wiki=" in folder:
            stored[folder[-1]] += sum(os.path.getsize(f"{folder}/{name}") for name in files if name.endswith(".parquet"))
    assert {r.wiki: r.bytes for r in load.wiki_storage_size_from_store(store).collect()} == stored


def test_revision_export_bytes(spark, tmp_path):
    rows = spark.createDataFrame([("w", 0, 1, 2, None, "NA", "2020-01-02 03:04:05"), ("w", 1, 3, 4, 0, None, "2020-01-02 00:00:00")], "wiki string, ns int, page long, revision long, contributor long, iso2 string, timestamp string")
    rows = rows.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    write_revisions_csv(rows.coalesce(1), str(tmp_path / "csv"))
    text = "".join(gzip.decompress(path.read_bytes()).decode() for path in (tmp_path / "csv" / "wiki=w").glob("*.gz"))
    lines = text.splitlines()
    assert sorted(set(lines), reverse=True) == ["ns,pageid,revisionid,contributorid,iso2,timestamp", '1,3,4,0,,"2020-01-02T00:00:00Z"', '0,1,2,,"NA","2020-01-02T03:04:05Z"']
    assert sorted(map(tuple, read_revisions_csv(spark, str(tmp_path / "csv")).collect())) == sorted(map(tuple, rows.collect()))


def test_small_editions_are_written_as_one_file_each(spark, tmp_path):
    """Rows of two editions come from eight tasks; each edition still has a single file."""
    rows = spark.range(0, 4000, 1, 8).select(F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("wiki"), F.lit(0).alias("ns"), F.col("id").alias("page"), F.col("id").alias("controversy_score"))
    write_scores_csv(rows, str(tmp_path / "scores"))
    assert [len(list((tmp_path / "scores" / f"wiki={wiki}").glob("*.gz"))) for wiki in "ab"] == [1, 1]


def test_large_exported_files_are_read_by_tasks_of_their_own(spark, tmp_path, monkeypatch):
    """Three large editions among forty small ones don't end up in one task."""
    monkeypatch.setattr("editscape.sources.csv_io.LARGE_FILE", 2000)
    sizes = spark.createDataFrame([(f"small{k}", 1) for k in range(40)] + [(f"large{k}", 5000) for k in range(3)], "wiki string, pages int")
    rows = sizes.selectExpr("wiki", "0 as ns", "explode(sequence(1L, cast(pages as long))) as page", "0L as controversy_score")
    write_scores_csv(rows, str(tmp_path / "scores"))
    found = read_scores_csv(spark, str(tmp_path / "scores"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))
    tasks = found.select("wiki", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({row.task for row in tasks if row.wiki.startswith("large")}) == 3


def test_stored_geotag_tuples_replace_the_dump(spark):
    """Geotags and tuples that can't be read are the same from stored tuples, without cutting dump lines again."""
    line = "INSERT INTO `geo_tags` VALUES (1,2,'earth',1,1.5,2.5,10,'city','Made up, for this test',NULL,NULL),(3,'no geotag');"
    dump = spark.createDataFrame([("w", 1, bytearray(line.encode()))], "wiki string, line_no int, line binary")
    tables = SimpleNamespace(geotag_dump=dump)
    plain, kept = WikiData(spark, inputs=tables), WikiData(spark, inputs=tables)
    tuples = kept.keep_geotag_tuples()
    assert kept.geo_tags.collect() == plain.geo_tags.collect() and kept.geo_tags.count() == 1
    assert geotag_tuple_quarantine(tuples).collect() == geotag_tuple_quarantine(dump).collect() != []
    assert "regexp" not in kept.geo_tags._jdf.queryExecution().optimizedPlan().toString()


def test_rows_read_from_an_export_are_stored_where_they_are(spark, tmp_path):
    """An edition's exported file becomes one stored file without being moved."""
    rows = spark.createDataFrame([(wiki, 0, page, page) for wiki in "ab" for page in range(50)], "wiki string, ns int, page long, controversy_score long")
    write_scores_csv(rows, str(tmp_path / "scores"))
    store = store_for(spark, "gathered")
    store.replace("page_controversy", read_scores_csv(spark, str(tmp_path / "scores")), ["a", "b"], gathered=True)
    found = store.read("page_controversy")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))
    assert len(found.inputFiles()) == 2
