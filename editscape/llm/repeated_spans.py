"""Remove long byte strings that occur more than once, by interval expansion on a Burrows-Wheeler transform.

Every 400-byte string is assigned to the smallest hash among the 100-byte strings
within it. Equal strings have equal smallest hashes, so all copies of a string come
to the same task, whichever documents they are in. Neighbouring strings mostly share
that hash and travel together as one stretch of text; equal stretches travel once.

A task indexes its stretches by suffix order and expands intervals of suffixes
backwards, one byte at a time and breadth first. That finds the common prefixes of
neighbouring suffixes in increasing length. The expansion stops at 400 bytes:
neighbours still unseparated share at least that much, so both are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.llm.common import sorted_groups, stored

LENGTH = 400
GRAM = 100
#: Bytes that one index covers, but for a single hash with more.
INDEX_BYTES = 1_900_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """Stretches of a text whose 400-byte strings share their smallest hash: (start, size, key, digest, again).

    ``size`` is in bytes; ``again`` says that the hash occurs more than once
    within the stretch, which may then repeat itself.
    """
    size = len(data)
    if size < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64, bool))
    codes = np.frombuffer(data, np.uint8)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[codes] * _powers(_BASE, size), dtype=np.uint64)))
    back = _powers(_INVERSE, size)
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * back[: size - GRAM + 1])
    width = LENGTH - GRAM + 1
    least = _window_minima(grams, width)
    begins = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    lasts = np.append(begins[1:], len(least)) - 1
    keys, ends = least[begins], lasts + LENGTH
    digests = _mixed((sums[ends] - sums[begins]) * back[begins] + (ends - begins).astype(np.uint64))
    again = np.array([np.count_nonzero(grams[b : e + width] == k) > 1 for b, e, k in zip(begins.tolist(), lasts.tolist(), keys, strict=True)], bool)
    return begins, ends - begins, keys.view(np.int64), digests.view(np.int64), again


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first 640 symbols; symbols are 0 to 256."""
    size = len(text)
    bits = max(1, int(size).bit_length())
    places = np.arange(size, dtype=np.uint64)
    ranks = np.zeros(size, np.uint64)
    for k in range(4):
        ranks = ranks * np.uint64(257)
        ranks[: max(0, size - k)] += text[k:].astype(np.uint64)
    depth, span = 4, 34
    while True:
        if span + bits <= 64:
            packed = np.sort(ranks << np.uint64(bits) | places)
            order = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
            ranked = packed >> np.uint64(bits)
        else:
            order = np.argsort(ranks, kind="stable")
            ranked = ranks[order]
        if depth > LENGTH:
            return order
        level = np.empty(size, np.uint64)
        level[order] = np.cumsum(np.concatenate(([False], ranked[1:] != ranked[:-1])))
        ranks = level << np.uint64(bits)
        ranks[: max(0, size - depth)] |= level[depth:] + np.uint64(1)
        depth, span = 2 * depth, 2 * bits


def repeated_starts(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Positions whose next ``length`` symbols also start at another position.

    Symbol 0 separates texts; positions with a 0 in reach are not to be relied on.
    """
    size = len(text)
    order = suffix_order(text)
    before = text[order - 1]  # the Burrows-Wheeler transform; the text ends with a separator
    by_symbol = np.argsort(before, kind="stable")
    mapped = np.empty(size, np.int64)
    mapped[by_symbol] = np.arange(size)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    earlier, later = np.full(size, -1), np.full(size, size)
    earlier[by_symbol[1:][same]] = by_symbol[:-1][same]
    later[by_symbol[:-1][same]] = by_symbol[1:][same]
    separated = np.zeros(size + 1, bool)  # between suffix k - 1 and suffix k
    separated[[0, size]] = True
    low, high = np.array([0]), np.array([size])
    for depth in range(length):
        # Members of all intervals, and for each preceding symbol its first and last member.
        sizes = high - low
        offsets = np.cumsum(sizes) - sizes
        members = np.arange(int(sizes.sum())) + np.repeat(low - offsets, sizes)
        letters = (before[members] > 0) | (depth == 0)  # a separator may end a string, not lie within it
        first = members[letters & (earlier[members] < np.repeat(low, sizes))]
        last = members[letters & (later[members] >= np.repeat(high, sizes))]
        # The symbol before an interval leads to another interval; those are disjoint, so both ends sort alike.
        low, high = np.sort(mapped[first]), np.sort(mapped[last]) + 1
        fresh = ~separated[high]
        separated[high] = True
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
    together = ~separated
    return order[together[:-1] | together[1:]]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of each stretch, as ranges of their first bytes."""
    held: list[tuple[int, int, bytes, int]] = []

    def search() -> pa.RecordBatch:
        parts, starts, at = [], [], 0
        for _, _, data, times in held:
            part = np.append(np.frombuffer(data, np.uint8).astype(np.int16) + 1, np.int16(0))
            starts.append(at)
            for _ in range(min(times, 2)):  # a second copy shows that all of it repeats
                parts.append(part)
                at += len(part)
        found = np.zeros(at + 1, bool)
        found[repeated_starts(np.concatenate(parts))] = True
        keys, digests, firsts, lasts = [], [], [], []
        for (key, digest, data, _), start in zip(held, starts, strict=True):
            own = np.concatenate(([False], found[start : start + len(data) - LENGTH + 1], [False]))
            edges = np.flatnonzero(own[1:] != own[:-1])
            keys += [key] * (len(edges) // 2)
            digests += [digest] * (len(edges) // 2)
            firsts += edges[::2].tolist()
            lasts += edges[1::2].tolist()
        columns = [pa.array(x, pa.int64()) for x in (keys, digests, firsts, lasts)]
        return pa.record_batch(columns, names=["key", "digest", "first", "last"])

    size = 0
    for _, group in sorted_groups(batches, ["key"]):
        rows = list(zip(*(group.column(k).to_pylist() for k in ("key", "digest", "data", "times")), strict=True))
        added = sum(min(times, 2) * (len(data) + 1) for _, _, data, times in rows)
        if held and size + added > INDEX_BYTES:
            yield search()
            held, size = [], 0
        held += rows
        size += added
    if held:
        yield search()


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of every document without repeated 400-byte strings: (doc_id, n_bytes, n_removed, n_spans, kept).

    Reads doc_id and text as UTF-8; other columns are ignored. A byte goes if any
    400-byte string over it also starts elsewhere, in the same document or another.
    Null counts as empty. Shorter texts are kept whole. Rows that repeat a text
    remove each other. ``kept`` holds the remaining bytes.
    """
    hashed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.unhex(F.md5("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(text.as_py().encode("utf-8")) for text in batch.column("text")]
            counts = [len(f[0]) for f in found]
            nodes = batch.column("node").take(pa.array(np.repeat(np.arange(batch.num_rows), counts)))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.record_batch([nodes, *columns], names=["node", "start", "size", "key", "digest", "again"])

    pieces = stored(hashed.select("node", "text").mapInArrow(cut, "node binary, start long, size long, key long, digest long, again boolean"), "stretches")
    shared = pieces.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("again")).filter("n > 1 or again").select("key")
    repeated = stored(pieces.join(shared, "key").select("node", "start", "size", "key", "digest"), "shared-stretches")
    places = repeated.groupBy("key", "digest").agg(F.count("*").alias("times"), F.min(F.struct("node", "start", "size")).alias("place"))
    texts = hashed.groupBy("node").agg(F.first("text").alias("text"))
    wanted = places.select("key", "digest", "times", "place.*")
    data = F.expr("substring(encode(text, 'UTF-8'), cast(start + 1 as int), cast(size as int))")
    ready = wanted.join(texts, "node").select("key", "digest", "times", data.alias("data")).repartition("key").sortWithinPartitions("key")
    found = ready.mapInArrow(_index, "key long, digest long, first long, last long")
    covered = repeated.join(found, ["key", "digest"]).select("node", (F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + LENGTH - 1).alias("end"))
    spans = covered.distinct().groupBy("node").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data = text.as_py().encode("utf-8")
                kept, at, removed = [], 0, []
                for span in spans or ():
                    if removed and span["begin"] <= at:
                        at = removed[-1] = max(at, span["end"])
                        continue
                    kept.append(data[at : span["begin"]])
                    at = span["end"]
                    removed.append(at)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), len(removed), left))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            if rows:
                yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = hashed.join(spans, "node", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
