"""Turn raw documents into training data.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before kept, and the dataset folder, and returns what it keeps. ``run`` applies
them to the ``documents`` table and writes every step's result to the shared
checkpoint folder, where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscape.llm import decontaminate, language, mixture, near_duplicates, queries
from editscape.llm.common import read_table, row_key, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    key = row_key("doc_id", "text", "lang", "source")
    evidence = docs.select(key.alias("doc_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("address"))
    rejected = language.identify(evidence).filter("not accepted").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, key == rejected["_rejected"], "left_anti")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixture.apply_mix(docs, mixture.mix_sources(docs))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's place in the token store that training reads."""
    return queries.stored_tokens(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("source mixture", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of a dataset folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
