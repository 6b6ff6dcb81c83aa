"""Each text operator applied to the tables of a dataset folder with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscape.llm import backoff_model, decontaminate, language, manifest, mixture, near_duplicates, page_text, paragraph_sketch, personal_data, repeated_spans, secret_scan, token_store, whitening
from editscape.llm.common import read_table
from editscape.session import new_run_id, scratch_path


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a mix of 150% of all words takes, sources weighing 3, 1, 2 in turn."""
    return mixture.mix_sources(read_table(spark, folder, "documents")).drop("source")


def _spans_by_kind(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Number of spans of each of ``kinds`` in every document, a digest of those spans, and all spans as text."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data by kind for every document, with all spans and a digest of the four base kinds' spans."""
    return _spans_by_kind(personal_data.personal_data(read_table(spark, folder, "documents")), personal_data.BASE_KINDS)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of secrets by kind for every document, with all spans and a digest of the three base kinds' spans."""
    return _spans_by_kind(secret_scan.secrets(read_table(spark, folder, "documents")), secret_scan.BASE_KINDS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness and that to the next document."""
    return paragraph_sketch.compare_with_edits(read_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, written to a store in doc_id order and read back from it."""
    return stored_tokens(read_table(spark, folder, "documents"))


def stored_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write a token store for ``documents`` to the shared folder and read it; the tokenizer defaults to TOKENIZER_DIR's byte-level one."""
    spark = documents.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_path(spark, "text", f"tokens-{new_run_id()}")
    token_store.write_tokens(documents, path, tokenizer)
    return token_store.read_tokens(spark, path)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with its probability and whether the document is accepted."""
    documents = read_table(spark, folder, "documents")
    return language.identify(documents.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("address")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document; a fifth of the documents, chosen by their ids' checksums, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    documents = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return backoff_model.score_texts(documents, "not held_out")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    left = repeated_spans.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return page_text.main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a manifest of the dataset, checked against rows of which a seventh are altered.

    Altered are the rows whose id's checksum 7 divides: their ``n_chars`` is one too large.
    """
    leaf = manifest.row_digest("doc_id", "source", "lang", "n_chars", "text")
    altered = manifest.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "lang", leaf.alias("leaf"), F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, altered).alias("altered")
    )
    folded = manifest.folded_root(F.coalesce("altered", "leaf"))
    proof = F.sha2(F.array_join("siblings.digest", ""), 256)
    proved = manifest.with_proofs(documents, "lang", "doc_id").select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root"))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 strongest whitened components."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
