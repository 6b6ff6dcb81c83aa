"""Edition history dumps in XML, read page by page with a declared schema.

Each ``<page>`` element becomes one row with its revisions, in document order,
as an array.  Page, revision and contributor ids stay apart because the
schema nests them; XML namespaces are ignored; an empty ``<sha1/>`` is NULL.
Malformed or truncated files make the read fail (``FAILFAST``).  The edition
name comes from the file path: a ``wiki=<name>`` folder or a file named
``<name>-<date>-...``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

REVISION_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("timestamp", StringType()),
        StructField("contributor", StructType([StructField("id", LongType()), StructField("ip", StringType())])),
        StructField("sha1", StringType()),
    ]
)
PAGE_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("ns", IntegerType()),
        StructField("id", LongType()),
        StructField("redirect", StructType([StructField("_title", StringType())])),
        StructField("revision", ArrayType(REVISION_SCHEMA)),
    ]
)

#: Edition name in a file's path.
WIKI_FROM_PATH = r"(?:wiki=([^/]+)/[^/]*$)|(?:/([^/=]+?)-[0-9]{8}-[^/]*$)"


def read_history_xml(spark: SparkSession, path: str) -> DataFrame:
    """wiki, ns, page_id, title, redirect, revisions for every page element under ``path``."""
    pages = (
        spark.read.format("xml")
        .option("rowTag", "page")
        .option("mode", "FAILFAST")
        .option("ignoreNamespace", True)
        .schema(PAGE_SCHEMA)
        .load(path)
    )
    file_path = F.col("_metadata.file_path")
    wiki = F.coalesce(
        F.nullif(F.regexp_extract(file_path, WIKI_FROM_PATH, 1), F.lit("")),
        F.nullif(F.regexp_extract(file_path, WIKI_FROM_PATH, 2), F.lit("")),
    )
    revisions = F.transform(
        F.coalesce(F.col("revision"), F.array().cast(ArrayType(REVISION_SCHEMA))),
        lambda r: F.struct(
            r["id"].alias("id"),
            r["timestamp"].alias("timestamp"),
            r["contributor"].alias("contributor"),
            F.nullif(r["sha1"], F.lit("")).alias("sha1"),
        ),
    )
    return pages.select(
        wiki.alias("wiki"),
        "ns",
        F.col("id").alias("page_id"),
        "title",
        F.col("redirect._title").alias("redirect"),
        revisions.alias("revisions"),
    )


def history_from_pages(pages: DataFrame) -> DataFrame:
    """Flatten page rows into history rows (wiki, ns, page, seq, revision, contributor, ip, timestamp, sha1).

    ``seq`` is the revision's position within its page in document order.
    """
    from editscape.functions.time import revision_time

    flat = pages.select("wiki", "ns", "page_id", F.posexplode("revisions").alias("seq", "r"))
    return flat.select(
        "wiki",
        "ns",
        F.col("page_id").alias("page"),
        F.col("seq").cast("bigint").alias("seq"),
        F.col("r.id").alias("revision"),
        F.col("r.contributor.id").alias("contributor"),
        F.col("r.contributor.ip").alias("ip"),
        revision_time(F.col("r.timestamp")).alias("timestamp"),
        F.col("r.sha1").alias("sha1"),
    )
