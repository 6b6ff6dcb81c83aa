"""Join documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Signatures of MinHash values are cut into bands, and documents that agree in a whole
band are candidates. Bands are as long as the wanted recall of pairs at the threshold
allows.

Candidates are not listed as pairs. Documents with a common band are linked to one
of them, and linked documents form clusters. Within a cluster every pair is then
compared exactly, in blocks of bounded size, and only each document's number of links
and a spanning set of them leave a task. A group of thousands of near copies thus
costs rows in proportion to its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.llm.common import sorted_groups, stored

SHINGLE = 5
THRESHOLD = 0.8
TREES = 40
LONGEST_PREFIX = 16
RECALL = 0.999
#: Different texts in one block, and their words. A longer text has a block to itself.
BLOCK_TEXTS = 1024
BLOCK_WORDS = 1_000_000
#: Shingles compared at once within a block.
COLUMNS = 4096


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest prefix by which a pair at the threshold meets in some tree with the wanted probability."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    data = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return np.zeros(0, np.uint64)
    # A word's hash is a polynomial of its bytes, taken from running sums over the whole text.
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers[:-1], dtype=np.uint64)))
    back = np.full(len(data) + 1, _INVERSE, np.uint64)
    back[0] = 1
    words = _mixed((sums[ends] - sums[begins]) * np.cumprod(back, dtype=np.uint64)[begins])
    width = min(SHINGLE, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = (runs + words[k : k + len(runs)]) * np.uint64(0xA0761D6478BD642F)
    return np.unique(_mixed(runs))


def forest_labels(found: np.ndarray, length: int) -> np.ndarray:
    """For every tree a hash of the first ``length`` MinHash values."""
    seeds = np.random.default_rng(5).integers(1, 1 << 32, (2, TREES * length), dtype=np.uint64).astype(np.uint32)
    values = (found >> np.uint64(32)).astype(np.uint32) ^ found.astype(np.uint32)
    least = np.full(TREES * length, np.iinfo(np.uint32).max, np.uint32)
    for begin in range(0, len(values), 256):
        part = values[begin : begin + 256, None] ^ seeds[0]
        part *= seeds[1] | np.uint32(1)
        np.minimum(least, part.min(axis=0), out=least)
    labels = np.arange(TREES, dtype=np.uint64)
    for column in least.reshape(TREES, length).T:
        labels = _mixed(labels * np.uint64(31) + column + np.uint64(1))
    return labels


def connected(edges: DataFrame) -> DataFrame:
    """Smallest member of each node's component: (node, root), from (a, b) edges.

    Every round takes the smallest root among neighbours and then the root's own
    root, so long chains halve. Nodes without edges don't appear.
    """
    ways = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(edges.filter("a != b").select(F.explode(ways).alias("_way")).select("_way.a", "_way.b").distinct(), "links")
    roots = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "roots")
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("node").alias("_via"), F.col("root").alias("_root"))
        # A root may itself have moved on since.
        following = stored(nearer.join(jump, F.col("via") == F.col("_via"), "left").select("node", "old", F.least("via", F.coalesce("_root", "via")).alias("root")), "roots")
        roots = following.select("node", "root")
        if following.filter("root != old").isEmpty():
            return roots


def candidates(labels: DataFrame) -> DataFrame:
    """Clusters of texts that share labels, directly or through others: (node, root), from (node, label) rows.

    Each text is tied to the first text of each of its labels. Tying all of those to the
    smallest among them leaves about one edge for each text, however many labels agree.
    """
    hubs = labels.groupBy("label").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1").select("label", "hub")
    met = labels.join(hubs, "label").groupBy("node").agg(F.collect_set("hub").alias("hubs"))  # no more than there are trees
    tied = met.select(F.explode(F.array_union("hubs", F.array("node"))).alias("a"), F.least("node", F.array_min("hubs")).alias("b"))
    return connected(tied)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each pair of blocks; (node, near, links) rows."""
    for (_, one, other), group in sorted_groups(batches, ["cluster", "one", "other"]):
        nodes, blocks, copies = (group.column(k).to_pylist() for k in ("node", "block", "copies"))
        sets = [shingles(text.as_py() or "") for text in group.column("text")]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count > 1  # a shingle of one text is in no intersection
        place = np.cumsum(shared) - 1
        owner, column = owner[shared[column]], place[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for begin in range(0, int(shared.sum()), COLUMNS):
            low, high = np.searchsorted(column, (begin, begin + COLUMNS))
            present = np.zeros((len(sets), COLUMNS), np.float32)
            present[owner[low:high], column[low:high] - begin] = 1
            common += present @ present.T
        close = common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-4
        close &= common > 0
        np.fill_diagonal(close, False)
        if one != other:  # pairs within a block are compared where the block meets itself
            side = np.array(blocks) == one
            close &= side[:, None] != side[None, :]
        links = close @ np.array(copies, np.float64)
        roots = np.arange(len(sets))
        while True:
            near = np.minimum(roots, np.where(close, roots[None, :], len(sets)).min(axis=1, initial=len(sets)))
            near = near[near]
            if (near == roots).all():
                break
            roots = near
        kept = np.flatnonzero(links)
        yield pa.record_batch(
            [pa.array([nodes[k] for k in kept], pa.string()), pa.array([nodes[roots[k]] for k in kept], pa.string()), pa.array(links[kept].astype(np.int64))],
            names=["node", "near", "links"],
        )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The class of every document: (doc_id, class_id, links, class_rank, text_md5).

    Reads doc_id and text; other columns are ignored. One row per input row.
    ``class_id`` is the smallest doc_id that the document is linked to, directly
    or through others; ``links`` counts the other documents at a similarity of
    0.8 or more; ``class_rank`` is 1 for one document of each class and 2 for the others.

    Equal texts are always linked; null counts as an empty text. A text without
    words is linked to equal texts only. Rows that repeat a doc_id count as
    documents of their own. Null ids come after all others. ``text_md5`` tells
    different texts with one id, or without any, apart.
    """
    length = prefix_length()
    hashed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.md5("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py()) for text in batch.column("text")]
            labels = [forest_labels(s, length).astype(np.int64).tolist() if len(s) else [] for s in sets]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("node"), pa.array([len(s) for s in sets], pa.int64()), pa.array(labels, pa.list_(pa.int64()))],
                names=["doc_id", "node", "size", "labels"],
            )

    signed = stored(hashed.select("doc_id", "node", "text").mapInArrow(sign, "doc_id long, node string, size long, labels array<long>"), "signatures")
    texts = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.max("size").alias("size"))
    # Numbers stand for texts here: should two texts share one, their clusters are merely compared together.
    labels = signed.groupBy("node").agg(F.first("labels").alias("labels")).select(F.xxhash64("node").alias("node"), F.explode("labels").alias("label"))
    clusters = candidates(labels).select(F.col("node").alias("_number"), F.col("root").alias("cluster"))

    members = stored(texts.join(clusters, F.xxhash64("node") == F.col("_number")).select("node", "cluster", "doc_id", "copies", "size"), "clusters")
    extent = members.groupBy("cluster").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_WORDS)).cast("int").alias("blocks"))
    blocked = members.join(extent, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # One document stands for each text, found by its id and text. Repeated rows merge before they are sent.
    row = F.concat_ws(":", "node", "doc_id").alias("row")
    chosen = hashed.groupBy(row).agg(F.first("text").alias("text")).join(blocked.select(row, "node", "copies", "cluster", "blocks", "block"), "row")
    ready = chosen.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ready = ready.select("cluster", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "node", "block", "copies", "text")
    ready = ready.repartition("cluster", "one", "other").sortWithinPartitions("cluster", "one", "other")
    links = stored(ready.mapInArrow(_links, "node string, near string, links long"), "near")

    classes = connected(links.select(F.col("node").alias("a"), F.col("near").alias("b")))
    linked = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = texts.join(classes, "node", "left").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = known.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("first"))
    known = known.join(first, "root").select(
        "node", F.col("first.doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), (F.col("first.node") == F.col("node")).alias("_leads")
    )
    leads = F.col("_leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return signed.select("doc_id", "node").join(known, "node").select("doc_id", "class_id", "links", F.when(leads, 1).otherwise(2).alias("class_rank"), F.col("node").alias("text_md5"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents with one of each class, all their columns kept.

    Rows that repeat the kept document, id and text, are dropped too. Documents
    of different classes stay even if they share an id or have none.
    """
    kept = near_duplicates(documents).filter("class_rank = 1").select(F.col("doc_id").alias("_kept"), F.col("text_md5").alias("_md5")).distinct()
    md5 = "_" + max(documents.columns, key=len)  # longer than every other name
    marked = documents.withColumn(md5, F.md5(F.coalesce("text", F.lit(""))))
    same = marked["doc_id"].cast("long").eqNullSafe(kept["_kept"]) & (marked[md5] == kept["_md5"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", md5]).drop(md5)
