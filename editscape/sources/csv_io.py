"""Gzip CSV exports of revisions and controversy scores, and their positional readers.

The files carry the established headers (``ns,pageid,revisionid,contributorid,
iso2,timestamp`` and ``ns,pageid,controversy``); readers map columns by
position, not by header name, and fail on a malformed line.  Text is quoted,
numbers are plain and null is an empty field.  Exports are partitioned by edition
(``wiki=<name>`` folders), one or more files each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscape.functions.time import revision_time
from editscape.session import by_edition

REVISIONS_HEADER = ["ns", "pageid", "revisionid", "contributorid", "iso2", "timestamp"]
SCORES_HEADER = ["ns", "pageid", "controversy"]

#: Bytes from which on a file is worth a task of its own: what Spark counts for opening any file.
LARGE_FILE = 4 << 20

_REVISIONS_CSV_SCHEMA = "ns int, pageid bigint, revisionid bigint, contributorid bigint, iso2 string, timestamp string"
_SCORES_CSV_SCHEMA = "ns int, pageid bigint, controversy bigint"


def _write(df: DataFrame, path: str) -> None:
    (
        by_edition(df)
        .write.partitionBy("wiki")
        .option("header", True)
        .option("compression", "gzip")
        .option("quote", "")
        .csv(path)
    )


def _quoted(text: F.Column) -> F.Column:
    """Text between quotes; null stays null, which the writer leaves empty."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_revisions_csv(revisions: DataFrame, path: str) -> None:
    """Export stored revision rows (wiki, ns, page, revision, contributor, iso2, timestamp)."""
    _write(
        revisions.select(
            "wiki",
            F.col("ns").alias("ns"),
            F.col("page").alias("pageid"),
            F.col("revision").alias("revisionid"),
            F.col("contributor").alias("contributorid"),
            _quoted(F.col("iso2")).alias("iso2"),
            _quoted(F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss'Z'")).alias("timestamp"),
        ),
        path,
    )


def write_scores_csv(scores: DataFrame, path: str) -> None:
    """Export page scores (wiki, ns, page, controversy_score)."""
    _write(scores.select("wiki", "ns", F.col("page").alias("pageid"), F.col("controversy_score").alias("controversy")), path)


def _read(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Rows of all exported files under ``path``; large files are read apart from small ones.

    Spark packs files into tasks by size plus a fixed cost for each. Read together, the many
    small editions raise the size of a pack until one task gets most large files, and gzip files can't be split.
    """
    reader = (
        spark.read.schema(schema + ", wiki string")
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .option("nullValue", "")
        .option("basePath", path)
    )
    sizes = {row.path: row.length for row in spark.read.format("binaryFile").load(path).select("path", "length").collect()}
    large = [name for name, size in sizes.items() if size >= LARGE_FILE]
    small = [name for name, size in sizes.items() if size < LARGE_FILE]
    if not (large and small):
        return reader.csv(path)
    return reader.csv(large).unionByName(reader.csv(small))


def _csv_time(text: F.Column) -> F.Column:
    """Dump form (``...Z``) or plain ``YYYY-MM-DD HH:MM:SS`` text to timestamp_ntz."""
    return F.coalesce(revision_time(text), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def read_revisions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed revision rows from exported CSV; empty fields and ``""`` are NULL, ``NA`` stays text."""
    raw = _read(spark, _REVISIONS_CSV_SCHEMA, path)
    text = F.col("timestamp")
    bad_time = F.when(text.isNotNull(), F.raise_error(F.concat(F.lit("malformed timestamp: "), text)).cast("timestamp_ntz"))
    return raw.select(
        "wiki",
        "ns",
        F.col("pageid").alias("page"),
        F.col("revisionid").alias("revision"),
        F.col("contributorid").alias("contributor"),
        F.nullif(F.col("iso2"), F.lit("")).alias("iso2"),
        F.coalesce(_csv_time(F.trim(text, F.lit("\r"))), bad_time).alias("timestamp"),
    )


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed score rows from exported CSV."""
    raw = _read(spark, _SCORES_CSV_SCHEMA, path)
    return raw.select("wiki", "ns", F.col("pageid").alias("page"), F.col("controversy").alias("controversy_score"))
