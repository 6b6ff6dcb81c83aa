"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should enter the mix ``target / source size`` times.
Whole copies are taken as they are. What remains is a fraction of a document,
and fractions are settled in pairs: words move at random from one document to
the other until one of them is taken wholly or not at all. Each move keeps the
source's total exactly and each document's expectation, so the mix meets its
targets far more closely than independent draws would. Pairs are settled in
small blocks; the one document that each block leaves open meets those of
neighbouring blocks on the next level of a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editscape.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Mean number of documents that one block settles.
BLOCK = 64
#: Words below which a remainder counts as none.
TOLERANCE = 1e-6


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0) -> DataFrame:
    """Words that each source contributes: (source, source_size, documents, target).

    ``sizes`` has (source, size) rows. Sources in code-point order, null last,
    take the weights in turn and share ``share`` times all words. No target
    passes ``ceiling`` times its source; what is cut off goes to the other
    sources by weight. Only one row a source is ever brought together.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("_turn", (F.row_number().over(order) - 1) % len(weights)).withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_turn") + 1).cast("int")).cast("double")
    )
    # Sources reach their ceiling in the order of ceiling / weight. The common level of
    # the others follows from what is left when all earlier ones are full.
    everything = Window.partitionBy()
    filled = Window.orderBy("_full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (
        weighed.withColumn("_cap", ceiling * F.col("source_size"))
        .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", share * F.sum("source_size").over(everything) - F.sum("_cap").over(filled) + F.col("_cap"))
        .withColumn("_open_weight", F.sum("_weight").over(everything) - F.sum("_weight").over(filled) + F.col("_weight"))
        .withColumn("_level", F.col("_left") / F.col("_open_weight"))
    )
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)["_level"]
    target = F.when(level.isNull(), F.col("_cap")).otherwise(F.least("_cap", level * F.col("_weight")))
    return levels.select("source", "source_size", "documents", target.alias("target"))


def _settle(items: Column) -> Column:
    """Settle the open documents of one block in turn; at most the last one stays open."""
    kind = "struct<doc_id:bigint,size:bigint,mass:double>"
    start = F.struct(
        F.array().cast(f"array<{kind}>").alias("done"),
        F.struct(F.lit(None).cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("size"), F.lit(0.0).alias("mass")).alias("held"),
    )

    def item(of: Column, mass: Column) -> Column:
        return F.struct(of["doc_id"].alias("doc_id"), of["size"].alias("size"), mass.alias("mass"))

    def pair(state: Column, new: Column) -> Column:
        held = state["held"]
        gain = F.least(held["size"] - held["mass"], new["mass"])
        loss = F.least(held["mass"], new["size"] - new["mass"])
        moved = F.when(new["draw"] * (gain + loss) < loss, gain).otherwise(-loss)
        one, other = item(held, held["mass"] + moved), item(new, new["mass"] - moved)
        settled = (one["mass"] <= TOLERANCE) | (one["mass"] >= held["size"] - TOLERANCE)
        return F.struct(
            F.array_append(state["done"], F.when(settled, one).otherwise(other)).alias("done"),
            F.when(settled, other).otherwise(one).alias("held"),
        )

    return F.aggregate(items, start, pair, lambda state: F.array_append(state["done"], state["held"]))


def pivotal_rounding(units: DataFrame, seed: int = 0) -> DataFrame:
    """Settle how many words of each document's last, partial copy are taken.

    ``units`` has one row for each (source, doc_id) with size, mass (0 to size)
    and documents (rows of its source). Returns (source, doc_id, mass); mass is
    0 or size for all but at most one document of a source.
    """
    draw = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)).alias("draw")
    blocks = F.ceil(F.col("documents") / BLOCK)
    widest = units.agg(F.max(blocks)).first()[0] or 1
    is_open = (F.col("mass") > TOLERANCE) & (F.col("mass") < F.col("size") - TOLERANCE)
    rows = units.select("source", "doc_id", "size", "mass", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), blocks).alias("block"))
    settled = [rows.filter(~is_open)]
    rows = rows.filter(is_open)
    while True:
        blocked = rows.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct(draw, "doc_id", "size", "mass"))).alias("items"))
        level = stored(blocked.select("source", "block", F.inline(_settle(F.col("items")))).filter("doc_id is not null or size > 0"), "mixture-level")
        if widest <= 1:
            settled.append(level)
            break
        settled.append(level.filter(~is_open))
        rows = level.filter(is_open).withColumn("block", F.floor(F.col("block") / BLOCK))
        widest = -(-widest // BLOCK)
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select("source", "doc_id", "mass")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, ceiling: float = 2.0, seed: int = 0) -> DataFrame:
    """Words of each document that the mix takes.

    Reads doc_id, source and text; other columns are ignored. Returns one row
    per input row: doc_id, source, size, source_size, target, taken. ``taken``
    counts repeats, so a document of 100 words taken twice has 200. One document
    of a source may be taken in part, which closes the gap to the target.

    Null or empty texts have size 0 and are taken with 0 words. A null source is
    a source of its own. Rows that share doc_id and source are rounded as one
    document and share the outcome in proportion to their sizes. An empty table
    gives an empty result. The same rows and seed always give the same mix.
    """
    sized = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size")), "mixture-sizes")
    units = sized.groupBy("source", "doc_id").agg(F.sum("size").alias("size"))
    targets = stored(source_targets(units, weights, share, ceiling), "mixture-targets").alias("t")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    same_source = F.col("u.source").eqNullSafe(F.col("t.source"))
    planned = units.alias("u").join(targets, same_source).select("u.*", "documents", (F.col("size") * (copies - F.floor(copies))).alias("mass"))
    rounded = pivotal_rounding(planned, seed).withColumnRenamed("source", "_source").withColumnRenamed("doc_id", "_doc_id")
    unit = units.select(F.col("source").alias("_s"), F.col("doc_id").alias("_d"), F.col("size").alias("_unit"))
    rounded = rounded.join(unit, F.col("_source").eqNullSafe(F.col("_s")) & F.col("_doc_id").eqNullSafe(F.col("_d")))
    part = F.when(F.col("_unit") > 0, F.round(F.col("size") * F.col("mass") / F.col("_unit"))).otherwise(0).cast("long")
    return (
        sized.alias("u")
        .join(rounded, F.col("u.source").eqNullSafe(F.col("_source")) & F.col("u.doc_id").eqNullSafe(F.col("_doc_id")))
        .join(targets, same_source)
        .select("doc_id", "u.source", "size", "source_size", "target", (F.floor(copies) * F.col("size") + part).cast("long").alias("taken"))
    )


def apply_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each row as often as its nearest whole number of copies.

    Keeps the columns of ``documents``. Rows without words are kept once.
    """
    counts = mix.groupBy("doc_id", "source").agg(
        F.when(F.sum("size") > 0, F.round(F.sum("taken") / F.sum("size"))).otherwise(1).cast("int").alias("copies")
    )
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & F.col("row.source").eqNullSafe(F.col("source"))
    return rows.join(counts, same).filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
