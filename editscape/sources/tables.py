"""Reading the raw input tables of a dataset folder.

A dataset folder holds one Parquet dataset per input: ``dump_pages``,
``dump_revisions``, ``geotag_dump``, ``ip_blocks``, ``boundaries`` and
``wiki_catalog``.  Paths always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("dump_pages", "dump_revisions", "geotag_dump", "ip_blocks", "boundaries", "wiki_catalog")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the dataset folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Inputs:
    """Lazy access to the input tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
