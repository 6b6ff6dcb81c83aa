"""Find secrets: patterns report the usual forms, and a battery of randomness tests reports other random strings.

Three kinds are always reported: values assigned to a name such as ``password``,
access keys that start with AKIA, and long hexadecimal strings. Every other long
token is tested. Its encoding is the smallest alphabet that holds it, and three
tests compare it with random strings of that alphabet and with ordinary text of
the corpus: how evenly its characters are used (chi-squared), how often it changes
between letters, capitals, digits and marks (runs), and how vowels follow one
another (serial correlation). A token that a random string would hardly give is
dropped; for the rest, the tests together give the chance that text looks as random.

Benjamini and Hochberg's procedure then sets how small that chance must be, for
each doubling of length by itself, since short tokens offer less evidence. Among tokens
reported as ``random`` at most about ``FALSE_SHARE`` are ordinary text.

A null or empty text has no spans, and very long ones are read whole. Repeated rows
are reported each, null ids stay null, an empty table gives an empty table, and
other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editscape.llm.common import stored

KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]
#: Share of ordinary tokens accepted among those reported as random.
FALSE_SHARE = 0.01
#: A token is dropped if a random string of its alphabet differs as much in one test with less than this chance.
LEAST_RANDOM = 0.001
#: No single test counts for more standard deviations than this, so that no test decides alone.
MOST_DEVIATIONS = 4.0

_ASSIGN = re.compile(r"""(?=[PpSsTtAa])(?i:pass(?:word|wd)|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")

SYMBOLS = ascii_lowercase + ascii_uppercase + digits + "+/-_"
#: Alphabets of usual encodings, smallest first.
ALPHABETS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    ascii_lowercase,
    ascii_uppercase,
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_uppercase + digits,
    ascii_lowercase + ascii_uppercase,
    ascii_lowercase + ascii_uppercase + digits,
    ascii_lowercase + ascii_uppercase + digits + "+/",
    ascii_lowercase + ascii_uppercase + digits + "-_",
    SYMBOLS,
]
_CODES = np.full(256, len(SYMBOLS), np.int64)
_CODES[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
_KIND = np.array([0] * 26 + [1] * 26 + [2] * 10 + [3] * 4)
_VOWEL = np.array([float(symbol in "aeiouyAEIOUY") for symbol in SYMBOLS])

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("size", pa.int32()), ("level", pa.int32())])
SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, size: int, level: int>>"
#: Levels count tenths of a power of ten by which a chance is below 1.
MOST_LEVEL = 1000


def _tail(deviations: float) -> float:
    """Chance that a normal value lies at least so many standard deviations above its mean."""
    return 0.5 * math.erfc(deviations / math.sqrt(2))


class Alphabet:
    """What the three tests give for random strings of an alphabet and for ordinary text in it.

    ``pairs`` counts neighbouring symbols in text.
    """

    def __init__(self, symbols: str, pairs: np.ndarray):
        self.symbols = frozenset(symbols)
        codes = _CODES[np.frombuffer(symbols.encode(), np.uint8)]
        if not self.symbols & frozenset(ascii_lowercase):  # text in capitals reads like any text
            raised = np.eye(len(SYMBOLS))[np.r_[26:52, 26 : len(SYMBOLS)]]
            pairs = raised.T @ pairs @ raised
        within = pairs[np.ix_(codes, codes)] + 1e-3  # symbols that text never uses stay possible
        self.random, self.text = (self._expected(joint / joint.sum(), codes) for joint in (np.ones_like(within), within))

    @staticmethod
    def _expected(joint: np.ndarray, codes: np.ndarray) -> tuple[float, float, float, float]:
        """Chance that two symbols agree, the same for three, share of changes of kind, and serial correlation of vowels."""
        share, vowel = joint.sum(axis=1), _VOWEL[codes]
        changes = float(joint[_KIND[codes][:, None] != _KIND[codes][None, :]].sum())
        mean = float(share @ vowel)
        spread = mean * (1 - mean)
        return float((share**2).sum()), float((share**3).sum()), changes, float(vowel @ joint @ vowel - mean * mean) / spread if spread else 0.0

    def deviations(self, codes: np.ndarray, expected: tuple[float, float, float, float]) -> list[float]:
        """Evenness, runs and serial correlation of a token, in standard deviations from what is expected; higher is more random."""
        n, (two, three, rate, serial) = len(codes), expected
        counts = np.bincount(codes)
        agree = float((counts * (counts - 1)).sum()) / (n * (n - 1))
        spread = (4 * (n - 2) * (three - two * two) + 2 * (two - two * two)) / (n * (n - 1))
        found = [(two - agree) / math.sqrt(spread)]
        changes = int((np.diff(_KIND[codes]) != 0).sum())
        found.append((changes - (n - 1) * rate) / math.sqrt((n - 1) * rate * (1 - rate)) if 0 < rate < 1 else 0.0)
        vowel = _VOWEL[codes] - _VOWEL[codes].mean()
        own = float(vowel[1:] @ vowel[:-1]) / float(vowel @ vowel) if vowel.any() else 0.0
        return [*found, (own - serial) * math.sqrt(n)]


class Battery:
    """The tests for every alphabet, given the pairs of neighbouring symbols in ordinary text."""

    def __init__(self, pairs: np.ndarray):
        self.pairs = pairs

    @cached_property
    def alphabets(self) -> list[Alphabet]:
        return [Alphabet(symbols, self.pairs) for symbols in ALPHABETS]

    def chance(self, token: str) -> float:
        """Chance that ordinary text looks as random as the token; 1 if it isn't like a random string either, or is a number."""
        used = frozenset(token)
        if used <= frozenset(digits):
            return 1.0
        alphabet = next(a for a in self.alphabets if used <= a.symbols)
        codes = _CODES[np.frombuffer(token.encode(), np.uint8)]
        if any(2 * _tail(abs(z)) < LEAST_RANDOM for z in alphabet.deviations(codes, alphabet.random)):
            return 1.0
        against = [max(-MOST_DEVIATIONS, min(MOST_DEVIATIONS, z)) for z in alphabet.deviations(codes, alphabet.text)]
        return _tail(sum(against) / math.sqrt(len(against)))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the three usual forms; offsets count code points."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


def symbol_pairs(documents: DataFrame) -> np.ndarray:
    """How often each symbol follows each other one within the texts."""
    size = len(SYMBOLS) + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            text = batch.column("text").drop_null().cast(pa.large_binary())
            if not len(text):
                continue
            ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            codes = _CODES[np.frombuffer(text.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
            pairs = codes[:-1] * size + codes[1:]
            between = np.unique(ends[1:-1] - ends[0])
            pairs[between[(between > 0) & (between < len(codes))] - 1] = size * size - 1
            total += np.bincount(pairs, minlength=size * size)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["pair", "times"])

    pairs = np.zeros(size * size)
    for row in documents.select("text").mapInArrow(count, "pair int, times long").groupBy("pair").agg(F.sum("times").alias("times")).collect():
        pairs[row.pair] = row.times
    return pairs.reshape(size, size)[:-1, :-1]


def _least_levels(found: DataFrame) -> dict[int, int]:
    """For each doubling of length, the level from which tokens are reported as random."""
    tested = found.select(F.explode("spans").alias("span")).filter("span.kind = 'random'").groupBy("span.size", "span.level").count()
    size = Window.partitionBy("size")
    as_random = F.sum("count").over(size.orderBy(F.desc("level")))
    chance = F.pow(F.lit(10.0), -F.col("level") / 10)
    ranked = tested.withColumns({"reported": as_random, "all": F.sum("count").over(size)})
    passed = ranked.filter(chance <= FALSE_SHARE * F.col("reported") / F.col("all"))
    return {row["size"]: row.least for row in passed.groupBy("size").agg(F.min("level").alias("least")).collect()}


def secrets(documents: DataFrame) -> DataFrame:
    """Spans of secrets in every document: (doc_id, spans of kind, start and end, by start, then kind)."""
    battery = Battery(symbol_pairs(documents))

    def spans(text: str) -> list[dict]:
        found = [(start, KINDS.index(kind), end, 0, 0) for kind, start, end in base_spans(text)]
        taken = [(start, end) for start, _, end, _, _ in found]
        for m in _TOKEN.finditer(text):
            if not any(start < m.end() and m.start() < end for start, end in taken):
                level = min(MOST_LEVEL, int(-10 * math.log10(max(battery.chance(m[0]), 1e-300))))
                found.append((m.start(), KINDS.index("random"), m.end(), len(m[0]).bit_length(), level))
        return [{"kind": KINDS[kind], "start": start, "end": end, "size": size, "level": level} for start, kind, end, size, level in sorted(found)]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(SPAN))], names=["doc_id", "spans"])

    found = stored(documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, SCHEMA), "secrets")
    least = _least_levels(found)

    def reported(span):
        random = F.lit(False)
        for size, level in least.items():
            random = random | ((span["size"] == size) & (span["level"] >= level))
        return (span["kind"] != "random") | random

    kept = F.transform(F.filter("spans", reported), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", kept.alias("spans"))
