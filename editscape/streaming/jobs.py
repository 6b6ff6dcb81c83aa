"""Streaming query jobs: each streams the dump revision rows of a dataset folder to the end.

The revision rows are read as a file stream from the folder's ``dump_revisions``
dataset, processed with an available-now trigger, and the written output is
read back as a batch DataFrame.  Output and checkpoints live in a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editscape.session import new_run_id, scratch_path
from editscape.sources.tables import Inputs, table_path
from editscape.streaming import revisions as sr


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, "editscape", f"stream-{name}-{new_run_id()}")
    return f"{base}/out", f"{base}/checkpoint"


def _stream(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return sr.revision_stream(spark, table_path(root, "dump_revisions"), inputs.dump_revisions.schema)


def stream_revision_countries(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _paths(spark, "revisions")
    inputs = Inputs(spark, root)
    sr.start_revision_countries(_stream(spark, root), inputs.dump_pages, inputs.ip_blocks, out, ckpt).awaitTermination()
    return sr.read_revision_countries(spark, out)


def stream_page_stats(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _paths(spark, "page-stats")
    sr.start_page_stats(_stream(spark, root), Inputs(spark, root).dump_pages, out, ckpt).awaitTermination()
    return sr.read_page_stats(spark, out)


def stream_wiki_day_edits(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _paths(spark, "day-edits")
    sr.start_wiki_day_edits(_stream(spark, root), out, ckpt).awaitTermination()
    return sr.read_wiki_day_edits(spark, out)


def stream_article_anon_edits(spark: SparkSession, root: str) -> DataFrame:
    out, ckpt = _paths(spark, "anon-edits")
    inputs = Inputs(spark, root)
    sr.start_article_anon_edits(_stream(spark, root), inputs.dump_pages, inputs.ip_blocks, out, ckpt).awaitTermination()
    return sr.read_article_anon_edits(spark, out)
