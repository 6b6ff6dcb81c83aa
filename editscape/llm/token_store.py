"""Store token ids in a compact binary form with quick access to single documents.

Ids are written as fixed-width little-endian integers and each document is
compressed on its own, with a zstandard dictionary that all documents share. The
dictionary is trained on serialized ids, so that even a short document compresses
well. A store is a folder with two Parquet tables:

``dictionary``
    one row: dictionary_hash, dictionary, id_bytes (width of one id).
``shards``
    one row for up to a few megabytes of documents in ascending doc_id order:
    range and shard (position), first_doc, last_doc, n_tokens, dictionary_hash,
    doc_ids, token_counts and offsets (packed integers, one a document), frames
    (the compressed documents one after another). ``offsets`` says where each
    document's frame begins, so one document is read without the others.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from editscape.llm.common import bucket_of, range_splits, shuffle_partitions

DICTIONARY_BYTES = 64 * 1024
#: Documents that the dictionary is trained on, about.
DICTIONARY_SAMPLE = 1000
SHARD_BYTES = 4 << 20
#: Memory for the words whose ids one worker keeps at hand, and what a word takes besides its characters and ids.
CACHE_BYTES, WORD_BYTES = 128 << 20, 200
LEVEL = 3

SHARD_SCHEMA = (
    "range int, shard int, first_doc long, last_doc long, n_docs long, n_tokens long, dictionary_hash string, "
    "doc_ids binary, token_counts binary, offsets binary, frames binary"
)


#: Letters, perhaps after a space, and then marks that are neither letters, digits nor white space.
PLAIN_WORD = re.compile(r"( ?[^\W\d_]+)([^\w\s]*)")
WIDE_GAP = re.compile(r"\s ")
#: A byte-level vocabulary writes visible Latin-1 bytes as themselves and the others, in order, as the characters from 256 up.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + k for k, b in enumerate(_HIDDEN)}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, word by word, and remembers the words.

    Such a tokenizer never joins characters across the gap between a word and a
    space after it, so words with the space before them can be encoded apart.
    Texts where white space comes before a space are encoded whole, and so are
    all texts if the tokenizer is of another kind.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.end = np.array([end_id], self.kind).tobytes()
        described = json.loads(tokenizer_json)
        splitter = described.get("pre_tokenizer") or {}
        self.splits = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space") and not described.get("normalizer")
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0
        self.marks: dict[str, bytes] = {"": b""}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part(self, part: str) -> bytes:
        """Ids of characters that the tokenizer keeps in one piece, straight from its model."""
        letters = part.encode().decode("latin-1").translate(BYTE_LETTERS)
        return b"".join([token.id.to_bytes(self.kind.itemsize, "little") for token in self.model.tokenize(letters)])

    def _learn(self, words: Iterable[str]) -> None:
        """Ids of words as they are after a space."""
        others = []
        for word in words:
            plain = PLAIN_WORD.fullmatch(" " + word)
            if plain and plain[1][1:].isalpha():
                letters, marks = plain.groups()
                if marks not in self.marks:
                    self.marks[marks] = self._part(marks)
                self.words[word] = self._part(letters) + self.marks[marks]
            else:
                others.append(word)
        self.words.update(zip(others, self._ids([" " + word for word in others]), strict=True))

    def serialized(self, texts: list[str]) -> list[bytes]:
        """Each text's ids and the end id, as packed integers.

        Once words fill half the memory, those not used again by the time the other half is full are forgotten.
        """
        if self.held > CACHE_BYTES // 2:
            self.words, self.older, self.marks, self.held = {}, self.words, {"": b""}, 0
        starts, rests = [], []
        for text in texts:
            whole = not self.splits or WIDE_GAP.search(text)
            first, *rest = (text,) if whole else text.split(" ")
            starts.append(first)
            rests.append(rest)
        new = set(filterfalse(self.words.__contains__, chain.from_iterable(rests)))
        known = new & self.older.keys()
        self.words.update((word, self.older[word]) for word in known)
        self._learn(new - known)
        self.held += sum(WORD_BYTES + len(word) + len(self.words[word]) for word in new)
        return [start + b"".join(map(self.words.__getitem__, rest)) + self.end for start, rest in zip(self._ids(starts), rests, strict=True)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """One encoder for each worker process, shared by its tasks."""
    return WordEncoder(tokenizer_json, end_id)


def _text_slices(texts: pa.Array, characters: int = 2_000_000) -> Iterator[list[str]]:
    """Texts in lists of bounded total length; a longer text comes alone."""
    held, size = [], 0
    for text in texts:
        value = text.as_py() or ""
        held.append(value)
        size += len(value)
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held


def train_dictionary(documents: DataFrame, tokenizer_json: str, end_id: int) -> bytes:
    """A zstandard dictionary from the serialized ids of about DICTIONARY_SAMPLE documents.

    The sample is the documents with the smallest hashes of their ids. With too
    few documents to train on, the dictionary is their ids as they are; without any it is empty.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, end_id)
        samples = [ids for batch in batches for texts in _text_slices(batch.column("text")) for ids in encoder.serialized(texts)]
        samples = [ids[: DICTIONARY_BYTES] for ids in samples]
        try:
            content = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            content = b"".join(samples)[-DICTIONARY_BYTES:]
        yield pa.record_batch([pa.array([content], pa.binary())], names=["dictionary"])

    total = documents.count()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(max(1, total // DICTIONARY_SAMPLE))) == 0
    sample = documents.filter(chosen).select("text").limit(2 * DICTIONARY_SAMPLE).coalesce(1)
    trained = sample.mapInArrow(train, "dictionary binary").first()
    return bytes(trained[0]) if trained else b""


def write_tokens(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every document, append ``end_id`` and write a store to ``path``.

    Reads doc_id and text; other columns are ignored. A null text counts as
    empty, so it has the end id alone. Null ids come first. Rows that repeat an
    id are all written, side by side. Very long texts are encoded whole, and an
    empty table gives a store without documents. Text that looks like a special token of the
    tokenizer gets its id, as the tokenizers library does by default.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    content = train_dictionary(rows, tokenizer_json, end_id)
    name = hashlib.sha256(content).hexdigest()
    width = word_encoder(tokenizer_json, end_id).kind.itemsize
    splits = range_splits(rows, "doc_id", shuffle_partitions(spark))
    shared = spark.sparkContext.broadcast((tokenizer_json, content))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, dictionary = shared.value
        encoder = word_encoder(tokenizer, end_id)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True, write_dict_id=False)
        for batch in batches:
            done = 0
            for texts in _text_slices(batch.column("text")):
                ids = encoder.serialized(texts)
                keys = batch.column("doc_id").slice(done, len(texts))
                done += len(texts)
                columns = [
                    pa.array(bucket_of(splits, keys)), keys, pa.array([len(x) // width for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(map(compressor.compress, ids), pa.binary()),
                ]
                yield pa.record_batch(columns, names=["range", "doc_id", "n_tokens", "tie", "frame"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, number, current = 0, 0, None

        def shard() -> pa.RecordBatch:
            keys, counts, frames = zip(*held, strict=True)
            offsets = np.cumsum([0, *map(len, frames)]).astype("<u8")
            known = [k for k in keys if k is not None]
            row = {
                "range": current, "shard": number, "first_doc": min(known, default=None), "last_doc": max(known, default=None), "n_docs": len(keys),
                "n_tokens": sum(counts), "dictionary_hash": name, "doc_ids": np.array([NO_ID if k is None else k for k in keys], "<i8").tobytes(),
                "token_counts": np.array(counts, "<u8").tobytes(), "offsets": offsets.tobytes(), "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_shard_schema())

        for batch in batches:
            for place, *document in zip(*(batch.column(k).to_pylist() for k in ("range", "doc_id", "n_tokens", "frame")), strict=True):
                if held and (place != current or size >= SHARD_BYTES):
                    yield shard()
                    number = number + 1 if place == current else 0
                    held, size = [], 0
                current = place
                held.append(tuple(document))
                size += len(document[2])
        if held:
            yield shard()

    encoded = rows.mapInArrow(encode, "range int, doc_id long, n_tokens long, tie long, frame binary")
    ordered = encoded.repartitionById(max(1, len(splits)), F.col("range")).sortWithinPartitions("range", "doc_id", "n_tokens", "tie")
    ordered.mapInArrow(pack, SHARD_SCHEMA).write.parquet(f"{path}/shards")
    spark.createDataFrame([(name, bytearray(content), width)], "dictionary_hash string, dictionary binary, id_bytes int").coalesce(1).write.parquet(f"{path}/dictionary")


#: Stands for a null doc_id in packed ids.
NO_ID = -(1 << 63)


def _shard_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in SHARD_SCHEMA.split(", "))])


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes, int]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return row["dictionary_hash"], bytes(row["dictionary"]), row["id_bytes"]


def read_document(shard: dict, doc_id: int, dictionary: bytes, id_bytes: int) -> list[int] | None:
    """The ids of one document from a row of ``shards``, without touching the others."""
    found = np.flatnonzero(np.frombuffer(shard["doc_ids"], "<i8") == doc_id)
    if not len(found):
        return None
    begin, end = np.frombuffer(shard["offsets"], "<u8")[found[0] : found[0] + 2].tolist()
    frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    return np.frombuffer(frames.decompress(bytes(shard["frames"][begin:end])), f"<u{id_bytes}").tolist()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers. Frames that
    name another dictionary than the store's are refused.
    """
    name, content, width = _dictionary(spark, path)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    # Ids before each shard: ranges first, one row each, then shards within their range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = shards.groupBy("range").agg(F.sum("n_tokens").alias("_n")).select(F.col("range").alias("_range"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("range").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select(F.col("range").alias("_range"), F.col("shard").alias("_shard"), F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("_within"))
    starts = starts.join(ranges, "_range").select("_range", "_shard", (F.col("_before") + F.col("_within")).alias("begin"))
    placed = shards.join(starts, (F.col("range") == F.col("_range")) & (F.col("shard") == F.col("_shard")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column("dictionary_hash")[row].as_py() != name:
                    raise ValueError(f"a shard was compressed with another dictionary than {name}")
                ids, counts, offsets = (np.frombuffer(batch.column(k)[row].as_buffer(), t) for k, t in (("doc_ids", "<i8"), ("token_counts", "<u8"), ("offsets", "<u8")))
                data = memoryview(batch.column("frames")[row].as_buffer())
                sums = []
                for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    tokens = np.frombuffer(frames.decompress(data[begin:end]), f"<u{width}")
                    sums.append(zlib.crc32(tokens.astype("<u4").tobytes()))
                start = batch.column("begin")[row].as_py() + np.cumsum(counts.astype(np.int64)) - counts.astype(np.int64)
                columns = [pa.array(ids, mask=ids == NO_ID), pa.array(start), pa.array(counts.astype(np.int64)), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    needed = placed.select("dictionary_hash", "doc_ids", "token_counts", "offsets", "frames", "begin")
    return needed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
