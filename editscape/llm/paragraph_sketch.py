"""Document fingerprints that two versions can be compared by: invertible Bloom lookup sketches.

A text is cut into paragraphs; each paragraph's digest is added to three cells
of a small table. Two tables of one size subtract cell by cell, equal paragraphs
cancel out, and peeling the cells that hold a single digest recovers the
paragraphs in which the versions differ. A table folds to half its size, so a
comparison starts small and is repeated at a larger size when peeling gets stuck.
"""

from __future__ import annotations

import hashlib
import re
import struct
from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.llm.common import bucket_of, range_splits, shuffle_partitions

#: Long lines are cut after punctuation once a piece has 120 characters, and before its length outgrows LENGTH_BITS.
PIECE = re.compile(r"[^\n]{120}[^\n]{0,65000}?[.!?;,|] |[^\n]{1,65535}")
SMALLEST = 8
LENGTH_BITS = 16
MASK = (1 << 64) - 1
CELL = struct.Struct("<hQH")

SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def digests(text: str) -> dict[int, int]:
    """Digest of every paragraph with its length in characters.

    The low bits of a digest hold the length, so a recovered digest tells how
    much text it stands for. A paragraph's repeats get digests of their own.
    """
    found: dict[int, int] = {}
    seen: Counter[str] = Counter()
    for piece in PIECE.findall(text):
        again = seen[piece]
        seen[piece] = again + 1
        length = len(piece)
        found[(xxhash.xxh3_64_intdigest(piece.encode("utf-8", "surrogatepass"), again) >> LENGTH_BITS << LENGTH_BITS) | length] = length
    return found


def _places(digest: int, size: int) -> tuple[int, int, int]:
    """Three cells, one in each third of the hash; folding a table keeps them apart or merges them alike."""
    mixed = (digest * 0x9E3779B97F4A7C15) & MASK
    low = size - 1
    return (mixed >> 16) & low, (mixed >> 32) & low, (mixed >> 48) & low


def _check(digest: int) -> int:
    return ((digest * 0xC2B2AE3D27D4EB4F) & MASK) >> 48


class Sketch:
    """Cells as (number of digests, XOR of digests, XOR of their checks)."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.count, self.keys, self.checks = [0] * size, [0] * size, [0] * size

    def add(self, digest: int, sign: int = 1) -> None:
        check = _check(digest)
        for place in _places(digest, self.size):
            self.count[place] += sign
            self.keys[place] ^= digest
            self.checks[place] ^= check

    def folded(self, size: int) -> Sketch:
        if size == self.size:
            return self
        out = Sketch(size)
        for k in range(self.size):
            place = k & (size - 1)
            out.count[place] += self.count[k]
            out.keys[place] ^= self.keys[k]
            out.checks[place] ^= self.checks[k]
        return out

    def copy(self) -> Sketch:
        out = Sketch(0)
        out.size, out.count, out.keys, out.checks = self.size, self.count[:], self.keys[:], self.checks[:]
        return out

    def minus(self, other: Sketch) -> Sketch:
        out = Sketch(self.size)
        out.count = [a - b for a, b in zip(self.count, other.count, strict=True)]
        out.keys = [a ^ b for a, b in zip(self.keys, other.keys, strict=True)]
        out.checks = [a ^ b for a, b in zip(self.checks, other.checks, strict=True)]
        return out

    def peel(self) -> dict[int, int] | None:
        """Digests held, with +1 or -1 for the side they come from; None if some can't be told apart. Uses up the sketch."""
        found: dict[int, int] = {}
        todo = [k for k, n in enumerate(self.count) if n & 1]
        while todo:
            place = todo.pop()
            digest, sign = self.keys[place], self.count[place]
            if not sign & 1 or not digest or self.checks[place] != _check(digest) or digest in found:
                continue
            places = _places(digest, self.size)
            if place not in places:
                continue
            # A digest may meet one cell twice or three times; the sign is that of its odd cells.
            sign = 1 if sign > 0 else -1
            found[digest] = sign
            self.add(digest, -sign)
            todo.extend(p for p in places if self.count[p] & 1)
        return None if any(self.count) or any(self.keys) else found

    def pack(self, length: int) -> str:
        cells = b"".join(map(CELL.pack, self.count, self.keys, self.checks))
        return f"{length}:{b64encode(cells).decode()}"

    @staticmethod
    def unpack(text: str) -> tuple[int, Sketch]:
        length, _, cells = text.partition(":")
        rows = list(CELL.iter_unpack(b64decode(cells)))
        out = Sketch(len(rows))
        out.count, out.keys, out.checks = (list(column) for column in zip(*rows, strict=True))
        return int(length), out


def sketch(found: dict[int, int]) -> Sketch:
    """The smallest sketch, from twice as many cells as digests up, that gives all its digests back."""
    size = SMALLEST
    while size < 2 * len(found):
        size *= 2
    while True:
        out = Sketch(size)
        for digest in found:
            out.add(digest)
        if out.copy().peel() is not None:
            return out
        size *= 2


def difference(one: Sketch, other: Sketch) -> dict[int, int]:
    """Digests that only one side has: +1 for the first, -1 for the second."""
    largest = min(one.size, other.size)
    whole = one.folded(largest).minus(other.folded(largest))
    # Three cells a digest: the share of empty cells tells about how many digests differ.
    empty = max(1, whole.keys.count(0))
    expected = -largest / 3 * log(empty / largest)
    size = min(SMALLEST, largest)
    while size < min(largest, 2 * expected):
        size *= 2
    while True:
        found = whole.folded(size).copy().peel()
        if found is not None:
            return found
        if size == largest:
            break
        size = min(2 * size, largest)
    # The smaller table can't hold all differences; each sketch alone gives all its digests.
    left, right = one.copy().peel(), other.copy().peel()
    return {d: 1 for d in left if d not in right} | {d: -1 for d in right if d not in left}


def likeness(length: int, one: Sketch, other_length: int, other: Sketch) -> float:
    """Share of both texts' characters that lies in paragraphs they have in common: 1 for equal, 0 for unlike."""
    total = length + other_length
    if not total:
        return 1.0
    low = (1 << LENGTH_BITS) - 1
    return max(0.0, 1.0 - sum(d & low for d in difference(one, other)) / total)


def fingerprint(text: str) -> str:
    """A text's fingerprint: equal texts have equal fingerprints."""
    found = digests(text)
    return sketch(found).pack(sum(found.values()))


def compare(fingerprint_a: str, fingerprint_b: str) -> float:
    """Likeness of two texts, from their fingerprints alone."""
    return likeness(*Sketch.unpack(fingerprint_a), *Sketch.unpack(fingerprint_b))


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of the text that follows."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them.

    Reads doc_id and text. The edited version takes its second half from the
    next document by ascending doc_id, the last one from the first. Null ids
    come first, ties are ordered by text, null texts count as empty. Each range
    of ids goes to one task together with the document that opens the next range.
    """
    parts = max(1, shuffle_partitions(documents.sparkSession))
    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "coalesce(text, '') as text")
    splits = range_splits(rows, "doc_id", parts)
    ranges = max(1, len(splits))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Give each document its range; the first one of a range also ends the range before."""
        for batch in batches:
            bucket = bucket_of(splits, batch.column("doc_id"))
            ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
            opens = np.isin(ids, splits) & batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            yield pa.record_batch([pa.array(bucket), pa.array(np.zeros(len(bucket), bool)), *batch.columns], names=["bucket", "follows", "doc_id", "text"])
            if opens.any():
                again = batch.filter(pa.array(opens))
                before = (bucket[opens] - 1) % ranges
                yield pa.record_batch([pa.array(before.astype(np.int32)), pa.array(np.ones(len(before), bool)), *again.columns], names=["bucket", "follows", "doc_id", "text"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
        """Each document with the one after it."""
        bucket, ended, held, first = None, True, None, None
        for batch in batches:
            for number, follows, doc_id, text in zip(*(batch.column(k).to_pylist() for k in ("bucket", "follows", "doc_id", "text")), strict=True):
                if number != bucket:
                    if held is not None:
                        yield *held, first
                    bucket, ended, held, first = number, False, None, text
                if ended:
                    continue
                if held is not None:
                    yield *held, text
                held, ended = (None, True) if follows else ((doc_id, text), False)
        if held is not None:
            yield *held, first

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        known: tuple[str, int, Sketch] | None = None  # the document after this one is usually next in turn
        for doc_id, text, following in pairs(batches):
            if known is None or known[0] != text:
                found = digests(text)
                known = text, sum(found.values()), sketch(found)
            _, length, own = known
            edited = edited_text(text, following)
            edited_digests = digests(edited)
            other = sketch(edited_digests)
            found = digests(following)
            known = following, sum(found.values()), sketch(found)
            edited_length = sum(edited_digests.values())
            out.append(
                (
                    doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own.pack(length), other.pack(edited_length),
                    likeness(length, own, edited_length, other), likeness(length, own, known[1], known[2]),
                )
            )
            if len(out) >= 500:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    routed = rows.mapInArrow(route, "bucket int, follows boolean, doc_id long, text string")
    together = routed.repartitionById(ranges, F.col("bucket")).sortWithinPartitions("bucket", "follows", "doc_id", "text")
    return together.mapInArrow(describe, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names=names)
