"""Raw dump files: gzip XML histories, gzip geotag SQL dumps and the catalog file.

The edition of a file comes from its path, a ``wiki=<name>`` folder or a file
named ``<name>-<date>-...``. A gzip file can only be unpacked from its start, so
one task reads it; that task merely cuts the text at the end tags of pages and
revisions. The pieces are then spread over the cluster and parsed there, so neither
a large file nor a page with a very long history occupies one task for long.

Files are judged one edition at a time: a file that is missing, can't be unpacked,
ends too early or holds malformed elements makes its own edition fail.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editscape.functions.time import revision_time
from editscape.session import stored
from editscape.sources.geotag_dump import INSERT_PREFIX
from editscape.sources.history_xml import PAGE_SCHEMA, REVISION_SCHEMA, WIKI_FROM_PATH

CATALOG_COLUMNS = [
    "language", "language_local", "code", "articles", "total", "edits",
    "admins", "users", "active_users", "images", "depth",
]
#: Column of ``from_xml`` that holds elements which don't fit the schema.
_BAD = "_malformed"
_PAGE_HEAD = ", ".join(f.simpleString().replace(":", " ", 1) for f in PAGE_SCHEMA if f.name != "revision")
_REVISION = ", ".join(f.simpleString().replace(":", " ", 1) for f in REVISION_SCHEMA)


def wiki_of(path: Column) -> Column:
    """Edition name in a file path."""
    found = [F.nullif(F.regexp_extract(path, WIKI_FROM_PATH, group), F.lit("")) for group in (1, 2)]
    return F.coalesce(*found)


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """The published edition list: tab-separated text under a header, read by position."""
    schema = ", ".join(f"{name} string" for name in CATALOG_COLUMNS)
    reader = spark.read.schema(schema).option("sep", "\t").option("header", True).option("quote", "").option("mode", "FAILFAST")
    return reader.csv(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """wiki, path for every file under ``path``; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select(wiki_of(F.col("path")).alias("wiki"), "path")


def _texts(spark: SparkSession, paths: list[str], separator: str) -> DataFrame:
    return spark.read.option("lineSep", separator).text(paths).select(F.col("_metadata.file_path").alias("path"), "value")


def _xml(text: Column, schema: str) -> Column:
    return F.from_xml(text, f"{schema}, {_BAD} string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD})


def read_histories(spark: SparkSession, paths: list[str]) -> DataFrame:
    """wiki, path, ns, page_id, page, seq, revision, ended for the elements of XML history files, stored.

    A page comes as one row per revision, with ``seq`` its position in the page;
    a page without revisions has one row without ``seq``. ``page`` is filled in a page's first row.
    ``ended`` marks the row for the end of a file. In ``page`` and ``revision``,
    ``_malformed`` holds text that could not be parsed.
    """
    pieces = _texts(spark, paths, "</page>")
    start = F.instr("value", "<page")
    parts = F.split(F.substr("value", F.greatest(start, F.lit(1))), "</revision>")
    cut = pieces.select("path", (start > 0).alias("is_page"), parts.alias("parts")).select(
        "path",
        "is_page",
        F.substring_index(F.col("parts")[0], "<revision>", 1).alias("head"),
        F.when(~F.col("is_page"), F.element_at("parts", -1)).alias("tail"),
        # What follows the last revision is no revision; a page without any keeps one row.
        F.posexplode_outer(F.when(F.size("parts") > 1, F.slice("parts", 1, F.size("parts") - 1))).alias("seq", "text"),
    )
    spread = cut.repartition("path", "head", "seq")
    first = F.col("is_page") & (F.coalesce("seq", F.lit(0)) == 0)
    body = F.concat(F.lit("<revision>"), F.substring_index("text", "<revision>", -1), F.lit("</revision>"))
    return stored(
        spread.select(
            wiki_of(F.col("path")).alias("wiki"),
            "path",
            F.regexp_extract("head", r"<ns>\s*(-?\d+)\s*</ns>", 1).try_cast("int").alias("ns"),
            F.regexp_extract("head", r"<id>\s*(\d+)\s*</id>", 1).try_cast("bigint").alias("page_id"),
            F.when(first, _xml(F.concat("head", F.lit("</page>")), _PAGE_HEAD)).alias("page"),
            F.col("seq").cast("bigint").alias("seq"),
            F.when(F.col("seq").isNotNull(), _xml(body, _REVISION)).alias("revision"),
            F.coalesce(F.col("tail").rlike(r"</[^<>]+>\s*$"), F.lit(False)).alias("ended"),
        ),
        "history-elements",
    )


def damaged_histories(elements: DataFrame, files: DataFrame) -> DataFrame:
    """wiki, reason for history files that end too early or hold malformed elements."""
    page, revision = F.col("page"), F.col("revision")
    bad_page = page[_BAD].isNotNull() | (page.isNotNull() & (page["id"].isNull() | page["ns"].isNull()))
    bad_revision = revision[_BAD].isNotNull() | (revision.isNotNull() & (revision["id"].isNull() | revision["timestamp"].isNull()))
    state = elements.groupBy("path").agg(F.max("ended").alias("ended"), F.max(F.coalesce(bad_page | bad_revision, F.lit(False))).alias("bad"))
    reason = F.when(F.col("bad"), F.lit("malformed history")).when(~F.coalesce("ended", F.lit(False)), F.lit("truncated history"))
    name = F.element_at(F.split("path", "/"), -1)
    found = files.select("wiki", name.alias("name")).join(state.select(wiki_of(F.col("path")).alias("wiki"), name.alias("name"), "ended", "bad"), ["wiki", "name"], "left")
    return found.select("wiki", reason.alias("reason")).where("reason is not null").distinct()


def pages_of(elements: DataFrame) -> DataFrame:
    """wiki, page_id, ns, title, redirect: one row per page element."""
    return elements.where("page is not null").select("wiki", "page_id", "ns", "page.title", F.col("page.redirect._title").alias("redirect"))


def history_of(elements: DataFrame) -> DataFrame:
    """The history relation; ``seq`` is the position within the page, in document order."""
    revision = F.col("revision")
    return elements.where(revision.isNotNull()).select(
        "wiki",
        "ns",
        F.col("page_id").alias("page"),
        "seq",
        revision["id"].alias("revision"),
        revision["contributor"]["id"].alias("contributor"),
        revision["contributor"]["ip"].alias("ip"),
        revision_time(revision["timestamp"]).alias("timestamp"),
        F.nullif(revision["sha1"], F.lit("")).alias("sha1"),
    )


def read_geotag_dumps(spark: SparkSession, paths: list[str]) -> DataFrame:
    """wiki, line_no, line (its bytes) for every line of geotag SQL dumps, stored; lines count from 1 in each edition."""
    numbered = _texts(spark, paths, "\n").select(
        wiki_of(F.col("path")).alias("wiki"), "path", F.monotonically_increasing_id().alias("id"), F.col("value").cast("binary").alias("line")
    )
    lines = stored(numbered, "geotag-lines")
    files = lines.groupBy("wiki", "path").agg(F.min("id").alias("first"), (F.max("id") - F.min("id") + 1).alias("span"))
    earlier = F.sum("span").over(Window.partitionBy("wiki").orderBy("path").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("path", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, "path").select("wiki", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def damaged_geotag_dumps(lines: DataFrame) -> DataFrame:
    """wiki, reason for geotag dumps with an INSERT line that ends too early."""
    text = F.col("line").cast("string")
    return lines.where(text.startswith(INSERT_PREFIX) & ~F.rtrim(text).endswith(";")).select("wiki", F.lit("truncated geotag dump").alias("reason")).distinct()


def edition_of_failure(error: Exception, wikis: list[str]) -> str | None:
    """The edition whose file a read error names, if any."""
    for path in re.findall(r"\b(?:file|hdfs|s3a?|viewfs|abfss?|gs):[^\s'\"]+", str(error)):
        found = re.search(WIKI_FROM_PATH, path.rstrip(".,"))
        name = found and (found[1] or found[2])
        if name in wikis:
            return name
    return None
