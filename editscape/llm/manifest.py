"""Merkle manifest: one digest for a whole dataset, and a short proof for every row.

Rows are leaves. Each group of rows (a language, say) has a binary tree over its
leaves in ascending order, a lone last node being hashed alone; the groups' roots,
ordered by group, form one more tree, whose root stands for the dataset.

Trees are cut into aligned blocks of ``BLOCK_HEIGHT`` levels, each built by one
task at most, and block roots are the leaves of the next layer. Inside a block the
nodes lie in van Emde Boas order: the top half of the levels first, then every
subtree below it, each laid out the same way. ``address`` finds a node by
arithmetic alone, when a block is built and when siblings are read from it.

Nulls, empty and very long texts are leaves like any others. Rows that share an
order value follow one another by leaf digest, and rows alike in both may stand in
either order, which changes no digest. A null group comes first. An empty table
gives an empty table. Other columns of the rows are returned as they are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editscape.llm.common import shuffle_partitions, stored

#: Levels above the leaves of a block: a block has at most 4,096 leaves.
BLOCK_HEIGHT = 12
SIBLINGS = "array<struct<digest: string, before: boolean>>"
BLOCK = "part string, block long, total long, tree binary, digest string"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each as its length in bytes and its text, so that no two rows read alike. Nulls are ``-``."""
    fields = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places, in van Emde Boas order, of nodes ``index`` at ``depth`` (root: 0) of a full tree with ``levels`` levels."""
    place = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        below, depth = levels - top, depth - top
        place += (1 << top) - 1 + (index >> depth) * ((1 << below) - 1)
        index = index & ((1 << depth) - 1)
        levels = below
    return place


def parents(nodes: np.ndarray) -> np.ndarray:
    """Digest of every two neighbours; a last node without neighbour is hashed alone."""
    joined = [b"".join(nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return np.array([hashlib.sha256(pair).hexdigest() for pair in joined], "S64")


def block_tree(leaves: np.ndarray) -> np.ndarray:
    """All nodes over ``leaves`` in van Emde Boas order; places without a node stay empty."""
    levels = (len(leaves) - 1).bit_length() + 1
    tree, nodes = np.zeros((1 << levels) - 1, "S64"), leaves
    for depth in range(levels - 1, -1, -1):
        tree[address(levels, depth, np.arange(len(nodes)))] = nodes
        nodes = parents(nodes) if depth else nodes
    return tree


def block_siblings(tree: np.ndarray, index: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Sibling of every node on the way from leaves ``index`` to the block's root, and whether it comes before that node.

    Rows are leaves, columns are levels from the leaves up. A node without sibling has an empty one.
    """
    levels = len(tree).bit_length()
    height = levels - 1 if total <= 1 << BLOCK_HEIGHT else BLOCK_HEIGHT
    found, before = np.zeros((len(index), height), "S64"), np.zeros((len(index), height), bool)
    for level in range(levels - 1):
        nodes = index >> level
        found[:, level] = tree[address(levels, levels - 1 - level, nodes ^ 1)]
        before[:, level] = nodes & 1
    return found, before


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.take(pc.sort_indices(rows["place"]))
    tree = block_tree(np.array(rows["digest"].to_pylist(), "S64"))
    total, root = rows["total"][0].as_py(), tree[:1]
    for _ in range(BLOCK_HEIGHT + 1 - len(tree).bit_length() if total > 1 << BLOCK_HEIGHT else 0):
        root = parents(root)
    names = [part.strip().split(" ")[0] for part in BLOCK.split(",")]
    return pa.table([rows["part"][:1], rows["block"][:1], [total], [tree.tobytes()], [root[0].decode()]], names=names)


def _prove(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    block = blocks.slice(0, 1).to_pylist()[0]
    tree = np.frombuffer(block["tree"], "S64")
    own, before = block_siblings(tree, rows["place"].to_numpy() & ((1 << BLOCK_HEIGHT) - 1), block["total"])
    above = np.array([step["digest"] or "" for step in block["siblings"]], "S64")
    digests = np.hstack([own, np.broadcast_to(above, (len(own), len(above)))])
    sides = np.hstack([before, np.broadcast_to(np.array([step["before"] for step in block["siblings"]], bool), (len(own), len(above)))])
    flat = digests.ravel()
    steps = pa.StructArray.from_arrays([pa.array(flat, mask=flat == b"").cast(pa.string()), pa.array(sides.ravel())], ["digest", "before"])
    offsets = np.arange(len(own) + 1, dtype=np.int32) * digests.shape[1]
    rows = rows.append_column("siblings", pa.ListArray.from_arrays(offsets, steps))
    for name in ("subroot", "root"):
        rows = rows.append_column(name, pa.array([block[name]] * len(own), pa.string()))
    return rows


def _in_order(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``place``, their position within their ``part``, and ``total``, its number of nodes.

    Rows are sorted over all tasks and written; a row's position is its number in its
    file's task plus the rows of earlier tasks, so no part has to fit into one task.
    """
    keys = ["part", *order, "_tie"]
    tied = nodes.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(shuffle_partitions(nodes.sparkSession), *keys).sortWithinPartitions(*keys).drop("_tie")
    rows = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "manifest-order").withColumn("_task", F.shiftright("_row", 33))
    counts = rows.groupBy("part", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    part = Window.partitionBy("part")
    earlier = F.coalesce(F.sum("_rows").over(part.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("part", "_task", (earlier - F.col("_first")).alias("_shift"), F.sum("_rows").over(part).alias("total"))
    return rows.join(starts, ["part", "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_task", "_shift")


def _layers(nodes: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Nodes and blocks of every layer, leaves first, until each part has one block."""
    layers, most = [], nodes.agg(F.max("total")).first()[0] or 0
    while most:
        nodes = nodes.withColumn("block", F.shiftright("place", BLOCK_HEIGHT))
        few = nodes.select("part", "block", "place", "total", "digest")
        blocks = stored(few.groupBy("part", "block").applyInArrow(_build, BLOCK), "manifest-blocks")
        layers.append((nodes, blocks))
        if most <= 1 << BLOCK_HEIGHT:
            break
        most = (most - 1 >> BLOCK_HEIGHT) + 1
        above = F.shiftright(F.col("total") - 1, BLOCK_HEIGHT) + 1
        nodes = blocks.filter(F.col("total") > 1 << BLOCK_HEIGHT).select("part", F.col("block").alias("place"), above.alias("total"), "digest")
    return layers


def _finished(layers: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Root of every part."""
    roots = [blocks.filter(F.col("total") <= 1 << BLOCK_HEIGHT).select("part", "digest") for _, blocks in layers]
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found


def _descend(layers: list[tuple[DataFrame, DataFrame]], crowns: DataFrame) -> DataFrame:
    """Leaves with all siblings up to the dataset's root; ``crowns`` holds those of each part's root."""
    proved = None
    for nodes, blocks in reversed(layers):
        last = F.col("total") <= 1 << BLOCK_HEIGHT
        ways = blocks.filter(last).drop("digest").join(crowns, "part")
        if proved is not None:
            above = proved.select("part", F.col("place").alias("block"), "siblings", "subroot", "root")
            ways = ways.unionByName(blocks.filter(~last).drop("digest").join(above, ["part", "block"]))
        schema = StructType(nodes.schema.fields + ways.select("siblings", "subroot", "root").schema.fields)
        proved = nodes.groupBy("part", "block").cogroup(ways.groupBy("part", "block")).applyInArrow(_prove, schema)
    return proved


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (their group's root), ``root`` and ``siblings``, the proof that their leaf belongs to it.

    ``leaf`` names the column of leaf digests. Siblings run from the leaf up; where a
    node was hashed alone, the sibling's digest is null. Columns that have the names of the
    results are replaced.
    """
    rows = rows.drop("siblings", "subroot", "root")
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = rows.select(part.alias("part"), F.col(order).alias("rank"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row"))
    layers = _layers(_in_order(stored(nodes, "manifest-leaves"), "rank", "digest"))
    if not layers:
        return rows.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in (("subroot", "string"), ("root", "string"), ("siblings", SIBLINGS))])
    subroots = _finished(layers).select(F.lit("").alias("part"), F.col("part").alias("group"), "digest")
    upper = _layers(_in_order(subroots, "group"))
    whole = _finished(upper).select("part", F.array().cast(SIBLINGS).alias("siblings"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    crowns = stored(_descend(upper, whole).select(F.col("group").alias("part"), "siblings", F.col("digest").alias("subroot"), "root"), "manifest-subroots")
    return _descend(layers, crowns).select("row.*", "subroot", "root", "siblings")


def folded_root(leaf: Column | str, siblings: Column | str = "siblings") -> Column:
    """Root that follows from a leaf digest and its siblings; it equals the dataset's root only for the original row."""

    def parent(node: Column, step: Column) -> Column:
        alone, other = step["digest"].isNull(), step["digest"]
        return F.sha2(F.when(alone, node).when(step["before"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf, parent)
