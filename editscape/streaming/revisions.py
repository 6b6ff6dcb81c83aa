"""Streaming revision jobs over dump revision rows arriving in any order and batches.

Each job reads revision rows as a file stream, drops repeats with a
checkpointed ``dropDuplicates`` on (wiki, rev_id) (no watermark: a late or
backdated row is never dropped), and hands each micro-batch to ordinary batch
code through ``foreachBatch``.  Micro-batch outputs are appended with their
batch id; a batch re-run after a failure can only repeat identical rows, and
readers resolve them (``read_*`` below), so a restart neither loses nor
duplicates rows.

Aggregating jobs keep their running aggregate in Spark state (update mode)
and append every changed row per batch; the current value of a key is the
row of its latest batch, since counts only grow and minima only fall.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editscape.functions.time import revision_time
from editscape.operators.geoip import geoip_country
from editscape.operators.revisions import REVISION_COLUMNS, distinct_pages


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def revision_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dump revision rows of the Parquet dataset ``source`` (a folder or one file) as a deduplicated stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        rows = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        rows = reader.parquet(source)
    return rows.dropDuplicates(["wiki", "rev_id"])


def _append_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a restart replaces its own folder.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _run(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str) -> StreamingQuery:
    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(availableNow=True)
        .start()
    )


def _latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    try:
        rows = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r", "batch_id")


# revisions with countries --------------------------------------------------------------------
def enrich_revisions(batch: DataFrame, pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Stored revision rows for a batch of deduplicated dump revision rows."""
    page_ns = distinct_pages(pages).select("wiki", "page_id", "ns")
    rows = batch.join(page_ns, ["wiki", "page_id"]).select(
        "wiki", "ns", F.col("page_id").alias("page"), F.col("rev_id").alias("revision"),
        F.col("contributor.id").alias("contributor"), F.col("contributor.ip").alias("ip"),
        revision_time("rev_timestamp").alias("timestamp"),
    )
    anon = F.col("contributor").isNull() & F.col("ip").isNotNull()
    countries = geoip_country(rows.where(anon).select("ip"), blocks).select("ip", "iso2")
    located = rows.where(anon).join(countries, "ip", "left")
    others = rows.where(~anon).withColumn("iso2", F.lit(None).cast("string"))
    return located.unionByName(others).select(*REVISION_COLUMNS)


def start_revision_countries(stream: DataFrame, pages: DataFrame, blocks: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append stored revision rows with editor countries as revision rows arrive."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _append_batch(out)(enrich_revisions(batch, pages, blocks), batch_id)

    return _run(stream, write, checkpoint, "append")


def read_revision_countries(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(out).drop("batch_id")
    return rows.dropDuplicates(["wiki", "revision"]).select(*REVISION_COLUMNS)


# running aggregates ----------------------------------------------------------------------------
def start_page_stats(stream: DataFrame, pages: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep (created_at, num_revisions) per page current as revision rows arrive."""
    page_ns = distinct_pages(pages).select("wiki", "page_id", "ns")
    agg = (
        stream.join(page_ns, ["wiki", "page_id"])
        .groupBy("wiki", "ns", F.col("page_id").alias("page"))
        .agg(
            F.min(revision_time("rev_timestamp")).alias("created_at"),
            F.count(F.lit(1)).alias("num_revisions"),
        )
    )
    return _run(agg, _append_batch(out), checkpoint, "update")


def read_page_stats(spark: SparkSession, out: str) -> DataFrame:
    return _latest_per_key(
        spark, out, ["wiki", "page"],
        "wiki string, ns int, page bigint, created_at timestamp_ntz, num_revisions bigint, batch_id bigint",
    ).select("wiki", "ns", "page", "created_at", "num_revisions")


def start_wiki_day_edits(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep daily revision counts per edition current, however late a row arrives."""
    agg = stream.groupBy("wiki", F.to_date(revision_time("rev_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count_if(F.col("contributor.id").isNull()).alias("anon_revisions"),
    )
    return _run(agg, _append_batch(out), checkpoint, "update")


def read_wiki_day_edits(spark: SparkSession, out: str) -> DataFrame:
    return _latest_per_key(
        spark, out, ["wiki", "day"], "wiki string, day date, revisions bigint, anon_revisions bigint, batch_id bigint"
    ).select("wiki", "day", "revisions", "anon_revisions")


def start_article_anon_edits(stream: DataFrame, pages: DataFrame, blocks: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep anonymous revision counts per article and editor country current.

    Each micro-batch's anonymous article revisions are resolved to countries
    with the batch IP lookup and appended as (wiki, page, iso2, revision)
    rows; the per-key counts are aggregated on read, so repeats across
    batches (already removed by the stream's dedupe) and re-run batches never
    count twice.
    """
    articles = distinct_pages(pages).where(F.col("ns") == 0).select("wiki", "page_id")
    anon = stream.where(F.col("contributor.id").isNull()).join(articles, ["wiki", "page_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        ip = F.col("contributor.ip")
        rows = batch.select("wiki", F.col("page_id").alias("page"), F.col("rev_id").alias("revision"), ip.alias("ip"))
        countries = geoip_country(rows.select("ip"), blocks).select("ip", "iso2")
        located = rows.join(countries, "ip", "left").select("wiki", "page", "revision", "iso2")
        _append_batch(out)(located, batch_id)

    return _run(anon, write, checkpoint, "append")


def read_article_anon_edits(spark: SparkSession, out: str) -> DataFrame:
    try:
        rows = spark.read.parquet(out)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "wiki string, page bigint, iso2 string, num_revisions bigint")
        raise
    once = rows.dropDuplicates(["wiki", "revision"])
    return once.groupBy("wiki", "page", "iso2").agg(F.count(F.lit(1)).alias("num_revisions"))
