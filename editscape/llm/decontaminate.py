"""Find benchmark passages in training documents by spaced-seed hashing.

A mask lays a window over consecutive words and skips some of its positions.
Two passages that differ in a skipped word still have the same hash, and several
masks skip different words. Hashes of all benchmark windows are joined with
those of all document windows. Around each hit, the two texts are then compared
word by word, and a passage counts when enough of its words agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscape.llm.common import row_key

#: 1 for words that are hashed, 0 for words that may differ.
MASKS = ("1101100111", "1110011011", "1011110101")
SPAN = len(MASKS[0])
#: Items with fewer words than a mask must agree in full; those with fewer than this many must be all of a text.
SHORTEST_PASSAGE = 5
#: Words compared around a hit, and the share of them that must agree.
COMPARED = 20
AGREEMENT = 0.8
#: Benchmark hashes joined at once; each side that is broadcast has this many rows at most.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Lower-case words between ASCII white space, without punctuation at their ends; [] for null."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[!-/:-@\[-`{-~]+(?=[\x20\x09-\x0D]|$)", "")
    return F.array_remove(F.split(plain, r"[\x20\x09-\x0D]+"), "")


def _hashed(rows: DataFrame, words: str, position: str) -> DataFrame:
    """One row for every window and mask, with the hash of the masked words and the window's position.

    A text with fewer words than a mask has places gives no rows.
    """
    count = F.greatest(F.size(words) - F.lit(SPAN - 1), F.lit(0))
    windows = F.arrays_zip(*[F.slice(words, F.lit(place + 1), count) for place in range(SPAN)])
    spread = rows.select("*", F.posexplode(windows).alias(position, "_window"))
    hashes = [F.xxhash64(F.lit(mask), *[F.col("_window")[str(k)] for k, bit in enumerate(mask) if bit == "1"]) for mask in MASKS]
    return spread.withColumn("_hash", F.explode(F.array(*hashes))).drop("_window")


def _short_items(rows: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Places where items with fewer words than a mask stand word for word; one table for each length that occurs."""
    found = []
    short = items.filter(F.size("item_words").between(1, SPAN - 1))
    for (length,) in short.select(F.size("item_words")).distinct().collect():  # at most SPAN - 1 lengths
        if length < SHORTEST_PASSAGE:
            windows = rows.filter(F.size("words") == length).select("doc_id", "_text", F.lit(0).alias("at"), F.col("words").alias("window"))
        else:
            passages = F.expr(f"transform(sequence(1, size(words) - {length - 1}), start -> slice(words, start, {length}))")
            windows = rows.filter(F.size("words") >= length).select("doc_id", "_text", F.posexplode(passages).alias("at", "window"))
        same = windows.join(short, F.col("window") == F.col("item_words"))
        found.append(same.select("doc_id", "_text", "item_id", "at", F.lit(length).alias("same")).distinct().select("doc_id", "item_id", "at", "same"))
    return found


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold passages of the benchmark: (doc_id, item_id, n_hits, matched_words, first_word).

    Reads doc_id and text of ``documents`` and item_id and text of ``benchmark``.
    One row for each document and item; ``n_hits`` counts agreeing windows,
    ``matched_words`` the most words that agree around one of them, ``first_word``
    is where the first one begins. Clean documents have no row.

    Null and empty texts hold nothing. Items of five to nine words are found where
    they stand word for word, shorter ones where they are a whole text.
    Rows that share a doc_id are reported together. A large benchmark is joined
    in several parts of a fixed size, each with all documents.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item_words")).distinct().withColumn("_item", F.xxhash64("item_words"))
    rows = documents.select("doc_id", words_of(F.col("text")).alias("words"), F.xxhash64("text").alias("_text"))
    total = len(MASKS) * (items.agg(F.sum(F.size("item_words"))).first()[0] or 0)
    parts = total // BROADCAST_ROWS + 1
    windows = _hashed(rows, "words", "at")
    hits = []
    for part in range(parts):
        known = _hashed(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), "item_words", "item_at")
        hits.append(windows.join(F.broadcast(known), "_hash"))
    found = reduce(DataFrame.unionByName, hits)
    # The same stretch of both texts, as far as both go, with the hit in its middle.
    before = F.least(F.lit((COMPARED - SPAN) // 2), "at", "item_at")
    length = F.least(F.lit(COMPARED), F.size("words") - F.col("at") + before, F.size("item_words") - F.col("item_at") + before)
    stretches = [F.first(F.slice(text, F.col(start) - before + 1, length)).alias(text) for text, start in (("words", "at"), ("item_words", "item_at"))]
    # Grouping first keeps the comparison out of the join, which then never copies whole texts. Ids may be shared by different texts.
    placed = found.groupBy("doc_id", "_text", "item_id", "_item", "at", "item_at").agg(*stretches)
    same = F.size(F.filter(F.zip_with("words", "item_words", lambda a, b: a == b), lambda equal: equal))
    agreeing = placed.select("doc_id", "item_id", "at", same.alias("same"), F.size("words").alias("length")).filter(F.col("same") >= AGREEMENT * F.col("length"))
    agreeing = reduce(DataFrame.unionByName, _short_items(rows, items), agreeing.drop("length"))
    return agreeing.groupBy("doc_id", "item_id").agg(
        F.count("*").alias("n_hits"), F.max("same").cast("long").alias("matched_words"), F.min("at").cast("long").alias("first_word")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with all their columns."""
    key = row_key("doc_id", "text")
    found = contaminated(documents.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, key == found["_found"], "left_anti")
