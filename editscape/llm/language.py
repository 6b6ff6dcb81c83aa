"""Identify the language of texts by combining several kinds of evidence.

Bayes' rule adds up, for every language, the log-likelihood of the text's byte
triples, the declared markup language, the suffix of the address, and a prior of
the host. Priors are smoothed down a hierarchy: all rows, then the address
suffix, then the host, each level drawing on the one above. All tables behind the
evidence are counts grouped by Spark over the whole input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editscape.llm.common import stored

#: Hash buckets of byte triples.
BUCKETS = 1 << 14
#: Labelled rows of each language that the text model is fitted on: up to twice as many, chosen by id hashes.
TRAINING_ROWS = 5_000
#: Labelled rows from which a language is part of the model.
LEAST_ROWS = 5
#: Neighbouring triples overlap and repeat each other; this share of their evidence counts.
TEXT_WEIGHT = 0.2
#: Probability that a declaration is right, and the weight of the level above in a prior.
DECLARED_RIGHT = 0.9
PRIOR_WEIGHT = 20.0
#: Posterior and letters per byte from which a document is accepted.
ACCEPTED = 0.5
#: Address suffixes that speak for a language.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "uk": "en", "us": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl"}
SUFFIX_FACTOR = 5.0


def host_of(address: Column) -> Column:
    """Lower-case host of an address; an address without a scheme counts as a host. '' for null."""
    return F.lower(F.regexp_extract(F.coalesce(address.cast("string"), F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/?#]*)", 1))


def suffix_of(host: Column) -> Column:
    return F.when(F.contains(host, F.lit(".")), F.substring_index(host, ".", -1)).otherwise("")


def declared_in(html: Column) -> Column:
    """Two-letter language that the html element declares; null if none."""
    found = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-zA-Z]{2})", 1))
    return F.when(found != "", found)


def _triples(data: bytes) -> np.ndarray:
    """Hash bucket of every byte triple; ASCII letters in lower case."""
    codes = np.frombuffer(b" " + data.lower() + b" ", np.uint8).astype(np.uint32)
    packed = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (packed * np.uint32(2654435761)) >> np.uint32(18)


def text_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each bucket in them, from rows (doc_id, text, language).

    Every language is fitted on a sample of its own, so rare ones are as well known
    as frequent ones. Codes on fewer than LEAST_ROWS rows are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(*(batch.column(k).to_pylist() for k in ("text", "language")), strict=True):
                found = np.bincount(_triples(text.encode("utf-8", "replace")), minlength=BUCKETS)
                totals[language] = totals.get(language, 0) + found
        for language, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.record_batch(
                [pa.array([language] * len(used), pa.int32()), pa.array(used, pa.int32()), pa.array(found[used], pa.int64())],
                names=["language", "bucket", "n"],
            )

    usable = labelled.filter("text is not null and language is not null and language != ''")
    sizes = dict(usable.groupBy("language").count().filter(F.col("count") >= LEAST_ROWS).collect())
    languages = sorted(sizes)
    table = np.full((len(languages), BUCKETS), 0.5)
    if languages:
        kinds = usable.sparkSession.createDataFrame([(name, k, max(1, sizes[name] // TRAINING_ROWS)) for k, name in enumerate(languages)], "language string, kind int, step long")
        sample = usable.join(F.broadcast(kinds), "language").filter(F.pmod(F.xxhash64("doc_id"), "step") == 0).select("text", F.col("kind").alias("language"))
        counts = sample.mapInArrow(count, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
        found = counts.toPandas()  # at most BUCKETS rows for each language
        table[found["language"], found["bucket"]] += found["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def host_priors(rows: DataFrame, languages: list[str]) -> DataFrame:
    """Log prior of every language for each host: (host, prior array).

    ``rows`` has (host, suffix, likely): likely is the language that the text
    alone speaks for. A host's counts are joined by PRIOR_WEIGHT rows of its
    suffix's shares, and those by as many of all rows' shares.
    """
    counts = [F.sum((F.col("likely") == k).cast("long")).alias(f"n{k}") for k in range(len(languages))]
    hosts = rows.groupBy("host", "suffix").agg(*counts)
    sums = [F.sum(f"n{k}").alias(f"n{k}") for k in range(len(languages))]
    suffixes = hosts.groupBy("suffix").agg(*sums)

    def shares(own: str, above: list[Column]) -> list[Column]:
        total = sum((F.col(f"{own}.n{k}") for k in range(len(languages))), F.lit(0))
        return [(F.col(f"{own}.n{k}") + PRIOR_WEIGHT * part) / (total + PRIOR_WEIGHT) for k, part in enumerate(above)]

    overall = suffixes.agg(*sums).alias("a")
    even = [F.lit(1.0 / max(1, len(languages)))] * len(languages)
    top = overall.select(*[share.alias(f"p{k}") for k, share in enumerate(shares("a", even))]).first()
    levels = suffixes.alias("s").select("suffix", *[share.alias(f"p{k}") for k, share in enumerate(shares("s", [F.lit(x) for x in top]))])
    joined = hosts.alias("h").join(levels.alias("l"), "suffix")
    return joined.select("host", F.array(*[F.log(share) for share in shares("h", [F.col(f"l.p{k}") for k in range(len(languages))])]).alias("prior"))


def identify(rows: DataFrame) -> DataFrame:
    """The language of every row: (doc_id, language, probability, accepted).

    ``rows`` has doc_id, text, declared (a language code or null) and address (a
    URL or a source name, or null); other columns are ignored. Declarations serve
    as labels of the text model and as evidence of their own.

    A row is accepted when its text has letters and one language reaches a
    probability of ACCEPTED. Null and empty texts have language null and are not
    accepted; so are all rows if nothing is declared anywhere. Repeated rows are
    judged alike. Null addresses share the prior of the host ''.
    """
    given = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lower("declared").alias("declared"), host_of(F.col("address")).alias("host"))
    languages, table = text_model(given.withColumnRenamed("declared", "language"))
    model = rows.sparkSession.sparkContext.broadcast(table.T.astype(np.float32).copy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for batch in batches:
            scores, letters = np.zeros((batch.num_rows, len(languages))), np.zeros(batch.num_rows, bool)
            for k, text in enumerate(batch.column("text")):
                value = text.as_py() or ""
                letters[k] = any(map(str.isalpha, value))
                if letters[k] and languages:
                    scores[k] = np.bincount(_triples(value.encode("utf-8", "replace")), minlength=BUCKETS).astype(np.float32) @ weights
            likely = pa.array(scores.argmax(axis=1) if languages else np.zeros(len(letters), int), pa.int32(), mask=~letters)
            values = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * len(languages), pa.array(scores.ravel()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("declared"), batch.column("host"), likely, values], names=["doc_id", "declared", "host", "likely", "scores"])

    scored = stored(given.mapInArrow(score, "doc_id long, declared string, host string, likely int, scores array<double>").withColumn("suffix", suffix_of(F.col("host"))), "language-scores")
    if not languages:
        return scored.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    known = F.array(*map(F.lit, languages))
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    spoken = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])
    evidence = F.array(
        *[
            TEXT_WEIGHT * F.col("scores")[k]
            + F.when(F.col("declared") == name, math.log(DECLARED_RIGHT)).when(F.array_contains(known, F.col("declared")), math.log(wrong)).otherwise(0.0)
            + F.when(spoken[F.col("suffix")] == name, math.log(SUFFIX_FACTOR)).otherwise(0.0)
            + F.col("prior")[k]
            for k, name in enumerate(languages)
        ]
    )
    judged = scored.join(host_priors(scored, languages), "host").select("doc_id", "likely", evidence.alias("evidence")).withColumn("best", F.array_max("evidence"))
    total = F.aggregate(F.transform("evidence", lambda e: F.exp(e - F.col("best"))), F.lit(0.0), lambda a, b: a + b)
    has_text = F.col("likely").isNotNull()
    language = F.when(has_text, F.element_at(known, F.array_position("evidence", F.col("best")).cast("int")))
    probability = F.when(has_text, 1 / total).otherwise(0.0)
    return judged.select("doc_id", language.alias("language"), probability.alias("probability"), (has_text & (probability >= ACCEPTED)).alias("accepted"))
