"""Score texts with an n-gram language model held as a weighted backoff automaton.

The model's states are the contexts of up to two words that occur in training. A
state has an arc for every word that follows it, and a failure arc to the next
shorter context. With n occurrences of a context, the failure arc weighs
PRIOR / (n + PRIOR), and an arc adds the word's own share to what the failure arc
leads to. All sequences count, down to those that occur once.

A text is read once from left to right. In each state the next word's arc is taken
if there is one; else the failure arc is, until a state has that arc. The logs of the
weights on the way add up to the text's score.

The automaton grows with the training text, so no process holds it. Its counts are
spread by the sequences' hashes. Texts are read in blocks; a block asks for the counts
of its own sequences and builds the states and arcs that its texts can reach. It sends
one message for each part of the counts, and never more messages than it has sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editscape.llm.common import shuffle_partitions, sorted_groups, stored
from editscape.llm.repeated_spans import _BASE, _BYTES, _mixed, _powers

ORDER = 3
#: Added to every word's count.
ADDED = 0.5
#: Occurrences of a context that the shorter context's prediction is worth.
PRIOR = 50.0
#: Hash of the end of a text, which is no word.
END = np.uint64(0x9E3779B97F4A7C15)
#: Text in a block, but for a single longer text, and tokens for which one part of the automaton answers.
BLOCK_BYTES = 8_000_000
PART_TOKENS = 1_500_000
#: Tokens after which a long text is handed to a further reader.
READER_TOKENS = 256

_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def _hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words, none of which is empty."""
    if not len(words):
        return np.zeros(0, np.uint64)
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    begins = np.cumsum(lengths) - lengths
    _, offsets, data = words.cast(pa.string()).buffers()
    codes = np.frombuffer(data, np.uint8)[np.frombuffer(offsets, np.int32)[words.offset] :][: int(lengths.sum())]
    places = np.arange(len(codes)) - np.repeat(begins, lengths)
    return _mixed(np.add.reduceat(_BYTES[codes] * _powers(_BASE, int(lengths.max()))[places], begins) + lengths.astype(np.uint64))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the place of every key among them.

    Sorting the upper bits together with the positions is much faster than sorting positions by key.
    """
    bits = np.uint64(len(keys).bit_length())
    packed = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ranked = keys[order]
    for at in np.flatnonzero(ranked[1:] < ranked[:-1]).tolist():  # a few keys differ in their lower bits alone
        upper = packed[at] >> bits << bits
        begin, end = np.searchsorted(packed, np.array([upper, upper | ((np.uint64(1) << bits) - np.uint64(1))], np.uint64)).tolist()
        order[begin:end] = order[begin:end][np.argsort(keys[order[begin:end]], kind="stable")]
        ranked[begin:end] = keys[order[begin:end]]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    where = np.empty(len(keys), np.int64)
    where[order] = np.cumsum(fresh) - 1
    return ranked[fresh], where


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space with A-Z in lower case, then the end, for each text.

    Returns the hashes of the distinct words, all tokens as places in that list,
    and each text's number of tokens.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    found, owners = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(found, "")
    coded = found.filter(real).dictionary_encode()
    hashes = np.append(_hashes(coded.dictionary), END)
    lengths = np.bincount(owners.filter(real).to_numpy(), minlength=len(texts)) + 1
    numbers = np.full(int(lengths.sum()), len(hashes) - 1, np.int32)
    inside = np.ones(len(numbers), bool)
    inside[np.cumsum(lengths) - 1] = False
    numbers[inside] = coded.indices.to_numpy()
    return hashes, numbers, lengths


def sequences(hashes: np.ndarray, numbers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct sequences of a block, in ascending order of their 64-bit keys.

    Also returns, for each length, the tokens that end such a sequence within their
    text, and then the place of every one of these sequences in the distinct ones.
    Keys of single words are odd. The last byte of longer sequences' keys tells only
    their length, and so compresses away.
    """
    words = hashes[numbers]
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ends, keys, longer = [np.arange(len(words))], [words | np.uint64(1)], words
    for size in range(2, ORDER + 1):
        longer = _mixed((np.concatenate((longer[:1], longer[:-1])) ^ np.uint64(size)) * _FACTOR + words)
        ends.append(np.flatnonzero(place >= size - 1))
        keys.append(longer[ends[-1]] & ~np.uint64(255) | np.uint64(2 * size))
    distinct, where = _distinct(np.concatenate(keys))
    return distinct, ends, where


class Automaton:
    """States and arcs that the texts of a block can reach.

    Both are numbered as the block's distinct sequences: a sequence is the arc for its
    last word from the state of the words before, and is itself the state in which the
    last two words, or the only one, were read. One more number stands for the root, the
    state without words. The root has arcs for all words, also for those unseen in training.
    """

    def __init__(self, counts: np.ndarray, ends: list[np.ndarray], where: np.ndarray, total: int, distinct: int):
        size, self.root = int(ends[0].size), len(counts)
        self.arcs = np.full((ORDER, size), self.root, np.int32)  # by length of the state: the arc for each token of the texts
        for length, (last, found) in enumerate(zip(ends, np.split(where, np.cumsum([len(e) for e in ends])[:-1]), strict=True)):
            self.arcs[length, last] = found
        self.known = np.append(counts > 0, False)
        self.failure = np.full(self.root + 1, self.root)
        self.target = np.arange(self.root + 1)
        self.length = np.zeros(self.root + 1, np.int8)
        occurrences = np.append(counts, 0)
        self.failure_weight = np.log10(PRIOR / (occurrences + PRIOR))
        chance = (occurrences + ADDED) / (total + ADDED * (distinct + 1))
        self.length[self.arcs[0]] = 1
        for length in range(1, ORDER):
            last = ends[length]
            arc, state, shorter = self.arcs[length, last], self.arcs[length - 1, last - 1], self.arcs[length - 1, last]
            self.failure[arc] = shorter
            chance[arc] = (occurrences[arc] + PRIOR * chance[shorter]) / (occurrences[state] + PRIOR)
            self.length[arc] = length + 1
        longest = self.length == ORDER
        self.target[longest] = self.failure[longest]
        unseen = ~self.known[self.target]
        self.target[unseen] = self.root
        self.length[self.root] = 0
        self.weight = np.log10(chance)

    def read(self, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of each text; texts are read side by side, a token of each at a time.

        A long text has several readers. Each but the first starts ORDER - 1 tokens
        early, without adding those up: no state knows more words than that.
        """
        readers = -(-lengths // READER_TOKENS)
        text = np.repeat(np.arange(len(lengths)), readers)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(readers) - readers, readers)
        begin = (np.cumsum(lengths) - lengths)[text] + nth * READER_TOKENS
        end = np.minimum(begin + READER_TOKENS, np.cumsum(lengths)[text])
        at = begin - np.where(nth > 0, ORDER - 1, 0)
        order = np.argsort(at - end, kind="stable")  # longest first, so that those still reading stay in front
        text, begin, end, at = text[order], begin[order], end[order], at[order]
        steps, sums, state = end - at, np.zeros(len(text)), np.full(len(text), self.root)
        for step in range(int(steps.max(initial=0))):
            busy = int(np.searchsorted(-steps, -step))
            now, here = state[:busy], at[:busy] + step
            arc = self.arcs[self.length[now], here]
            passed = np.zeros(busy)
            lost = np.flatnonzero(~self.known[arc] & (now != self.root))
            while len(lost):
                passed[lost] += self.failure_weight[now[lost]]
                now[lost] = self.failure[now[lost]]
                arc[lost] = self.arcs[self.length[now[lost]], here[lost]]
                lost = lost[~self.known[arc[lost]] & (now[lost] != self.root)]
            sums[:busy] += np.where(here >= begin[:busy], passed + self.weight[arc], 0)
            state[:busy] = self.target[arc]
        return np.bincount(text, weights=sums, minlength=len(lengths))


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed; equal bytes of all numbers lie together."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view(np.uint64).ravel()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each block with the training counts of the sequences that it asks for."""
    for (part,), group in sorted_groups(batches, ["part"]):
        blocks, scored, sizes = (group.column(k).to_pylist() for k in ("block", "scored", "n"))
        keys = np.concatenate([np.cumsum(_unpacked(data.as_py(), n), dtype=np.uint64) for data, n in zip(group.column("keys"), sizes, strict=True)])
        times = np.concatenate([_unpacked(data.as_py(), n) for data, n in zip(group.column("times"), sizes, strict=True)])
        distinct, where = _distinct(keys)
        totals = np.bincount(where, weights=times).astype(np.uint64)
        of_words = totals[distinct & np.uint64(1) == 1]
        n_words, n_tokens, at = int(np.count_nonzero(of_words)), int(of_words.sum()), 0
        for block, wanted, n in zip(blocks, scored, sizes, strict=True):
            answer = _packed(totals[where[at : at + n]]) if wanted else None
            at += n
            columns = [pa.array([block]), pa.array([part], pa.int32()), pa.array([n]), pa.array([answer], pa.binary()), pa.array([n_words]), pa.array([n_tokens])]
            yield pa.record_batch(columns, names=["block", "part", "n", "counts", "n_words", "n_tokens"])
            n_words = n_tokens = 0


def score_texts(documents: DataFrame, training: DataFrame | str) -> DataFrame:
    """Score every document with a model of the ``training`` rows' texts.

    ``training`` is a table of its own, or a condition that picks rows of
    ``documents``; those are then read once for both. Reads text of both and keeps
    the other columns of ``documents``, which may not be named as the new ones:
    n_tokens, n_known (tokens that occur in training), train_tokens, base_score
    (log10 probability of the words taken alone, each count raised by ADDED) and
    score (that of the model).

    A null text counts as empty and has the end alone. Without training rows all
    scores are those of unseen words. Repeated rows are scored each.
    """
    kept = [name for name in documents.columns if name != "text"]
    if isinstance(training, str):
        rows = documents.select("text", F.coalesce(F.expr(training), F.lit(False)).alias("_trains"), F.lit(True).alias("_scored"), F.struct(F.lit(0).alias("_"), *kept).alias("_kept"))
    else:
        own = documents.select("text", F.lit(False).alias("_trains"), F.lit(True).alias("_scored"), F.struct(F.lit(0).alias("_"), *kept).alias("_kept"))
        rows = own.unionByName(training.select("text", F.lit(True).alias("_trains"), F.lit(False).alias("_scored"), F.lit(None).cast(own.schema["_kept"].dataType).alias("_kept")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            filled = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BLOCK_BYTES
            edges = [0, *(np.flatnonzero(filled[1:] != filled[:-1]) + 1).tolist(), len(texts)]
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                if begin == end:
                    continue
                hashes, numbers, lengths = tokens(texts[begin:end])
                part = batch.slice(begin, end - begin)
                trains = part.column("_trains").to_numpy(zero_copy_only=False)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.select(["_scored", "_kept"]).schema) as stream:
                    stream.write_batch(part.select(["_scored", "_kept"]))
                scored = pc.any(part.column("_scored")).as_py()
                values = [block, scored, len(numbers), hashes.tobytes(), numbers.tobytes(), lengths.astype(np.int64).tobytes(), trains.tobytes(), sink.getvalue().to_pybytes()]
                yield pa.record_batch([pa.array([value]) for value in values], names=["block", "scored", "size", "hashes", "numbers", "lengths", "trains", "rows"])
                block += 1

    blocks = stored(rows.mapInArrow(read, "block long, scored boolean, size long, hashes binary, numbers binary, lengths binary, trains binary, rows binary"), "model-blocks")
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(shuffle_partitions(documents.sparkSession), size // PART_TOKENS + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)
        for batch in batches:
            for block, scored, *data in zip(*(batch.column(k) for k in ("block", "scored", "hashes", "numbers", "lengths", "trains")), strict=True):
                hashes, numbers, lengths, trains = (np.frombuffer(x.as_py(), kind) for x, kind in zip(data, (np.uint64, np.int32, np.int64, bool), strict=True))
                keys, ends, where = sequences(hashes, numbers, lengths)
                of_training = np.repeat(trains, lengths)
                times = np.bincount(where, weights=np.concatenate([of_training[k] for k in ends]), minlength=len(keys)).astype(np.uint64)
                edges = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
                for part, (begin, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    if begin < end:
                        steps = np.diff(keys[begin:end], prepend=np.uint64(0))
                        columns = [pa.array([part], pa.int32()), pa.array([block.as_py()]), pa.array([scored.as_py()]), pa.array([end - begin]), pa.array([_packed(steps)]), pa.array([_packed(times[begin:end])])]
                        yield pa.record_batch(columns, names=["part", "block", "scored", "n", "keys", "times"])

    asked = blocks.select("block", "scored", "hashes", "numbers", "lengths", "trains").mapInArrow(ask, "part int, block long, scored boolean, n long, keys binary, times binary")
    counted = asked.repartitionById(parts, "part").sortWithinPartitions("part")
    answers = stored(counted.mapInArrow(_count, "block long, part int, n long, counts binary, n_words long, n_tokens long"), "model-counts")
    distinct, total = answers.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        hashes, numbers, lengths = (np.frombuffer(block.column(k)[0].as_py(), kind) for k, kind in (("hashes", np.uint64), ("numbers", np.int32), ("lengths", np.int64)))
        _, ends, where = sequences(hashes, numbers, lengths)
        counts = counts.sort_by("part")
        counted = np.concatenate([_unpacked(data.as_py(), n.as_py()) for data, n in zip(counts.column("counts"), counts.column("n"), strict=True)]).astype(np.float64)
        begins, seen = np.cumsum(lengths) - lengths, counted[where[: len(numbers)]]
        alone = np.add.reduceat(np.log10((seen + ADDED) / (total + ADDED * (distinct + 1))), begins)
        n_known = np.add.reduceat((seen > 0).astype(np.int64), begins)
        scores = Automaton(counted, ends, where, total, distinct).read(lengths)
        rows = pa.ipc.open_stream(block.column("rows")[0].as_py()).read_all().combine_chunks()
        columns = [pc.struct_field(rows.column("_kept"), name) for name in kept]
        new = [lengths, n_known, np.full(len(lengths), total, np.int64), alone, scores]
        return pa.table([*columns, *map(pa.array, new)], names=[*kept, *"n_tokens n_known train_tokens base_score score".split()]).filter(rows.column("_scored"))

    schema = ", ".join([*[f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in kept], "n_tokens long, n_known long, train_tokens long, base_score double, score double"])
    texts = blocks.filter("scored").select("block", "hashes", "numbers", "lengths", "rows")
    return texts.groupBy("block").cogroup(answers.filter("counts is not null").select("block", "part", "n", "counts").groupBy("block")).applyInArrow(score, schema)
