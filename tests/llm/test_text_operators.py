"""Text operators against brute force, round trips and hand-worked cases. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from editscape.llm import (
    backoff_model,
    decontaminate,
    language,
    mixture,
    near_duplicates,
    page_text,
    paragraph_sketch,
    personal_data,
    repeated_spans,
    token_store,
)

SCHEMA = "doc_id long, text string, source string, lang string, bucket int"


def words(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefgh", k=chosen.randint(2, 6))) for _ in range(count))


def table(spark, texts):
    """Documents with a column whose name the operators also use."""
    return spark.createDataFrame([(k, text, "ab"[k % 2], "en", k) for k, text in enumerate(texts)], SCHEMA)


def test_mix_meets_targets(spark):
    sizes = [random.Random(k).randint(0, 300) for k in range(400)]
    rows = mixture.mix_sources(table(spark, [words(k, n) for k, n in enumerate(sizes)] + [None, ""])).toPandas()
    assert sorted(rows["size"]) == sorted([*sizes, 0, 0])
    assert (rows["taken"] <= 2 * rows["size"]).all()
    for _, source in rows.groupby("source"):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) < 5
    assert rows.groupby("source")["target"].first().sum() == pytest.approx(1.5 * sum(sizes))


def test_repeats_match_brute_force():
    chosen = random.Random(4)
    for length in (3, 8):
        text = np.array([chosen.choice([0, 1, 2, 3, 1, 2]) for _ in range(300)] + [0], np.int16)
        grams = [tuple(text[k : k + length].tolist()) for k in range(len(text) - length + 1)]
        expected = {k for k, gram in enumerate(grams) if 0 not in gram and grams.count(gram) > 1}
        found = {k for k in repeated_spans.repeated_starts(text, length).tolist() if k < len(grams) and 0 not in grams[k]}
        assert found == expected


def test_repeated_passage_is_removed(spark):
    passage = words(1, 150)
    rows = {r.doc_id: r for r in repeated_spans.remove_repeats(table(spark, [words(2, 90) + passage, passage + words(3, 90), words(4, 300), "a" * 900, None])).collect()}
    assert rows[0].kept.decode() == words(2, 90) and rows[1].kept.decode() == words(3, 90)
    assert (rows[2].n_removed, rows[3].n_removed, rows[4].n_bytes) == (0, 900, 0)


def test_near_duplicates_form_classes(spark):
    text = words(5, 200)
    changed = text.split()
    changed[100] = "zzz"
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, [text, text, " ".join(changed), words(6, 200), None, ""])).collect()}
    assert [rows[k].class_id for k in range(6)] == [0, 0, 0, 3, 4, 4]
    assert [rows[k].links for k in range(6)] == [2, 2, 2, 0, 1, 1]


def test_near_duplicates_match_all_pairs(spark):
    """Links and classes of texts with 0 to 12 changed words against every pair's exact similarity."""
    texts, chosen = [], random.Random(21)
    for group in range(12):
        base = words(100 + group, 120).split()
        for changes in range(0, 13, 2):
            text = list(base)
            for place in chosen.sample(range(120), changes):
                text[place] = "zz"
            texts.append(" ".join(text))
    sets = [{tuple(text.split()[k : k + 5]) for k in range(116)} for text in texts]
    links = [{b for b in range(len(sets)) if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in range(len(sets))]
    classes = list(range(len(sets)))
    for _ in sets:
        classes = [min([classes[a], *(classes[b] for b in links[a])]) for a in range(len(sets))]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert sum(map(len, links)) > 20
    assert [(rows[k].class_id, rows[k].links) for k in range(len(texts))] == [(classes[k], len(links[k])) for k in range(len(texts))]


def test_one_of_each_class_keeps_texts_that_share_an_id(spark):
    one, other, third = words(11, 80), words(12, 80), words(13, 80)
    rows = [(None, one), (None, other), (None, one), (1, other), (2, third), (2, third), (2, words(14, 80)), (3, None), (3, "")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(row.text or "" for row in kept.collect()) == sorted(["", one, other, third, words(14, 80)])


def test_benchmark_passage_with_substitutions(spark):
    item = words(7, 30).split()
    item[14] = "other"
    docs = table(spark, [words(8, 50) + " " + " ".join(item) + " " + words(9, 20), words(10, 100), None])
    benchmark = spark.createDataFrame([(1, words(7, 30)), (2, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()] == [(0, 1)]


def test_short_benchmark_items_match_word_for_word(spark):
    docs = table(spark, ["so One two, three four five six", "one two three four six five", "Yes.", "yes and no", "one two three four five one two three four five", None])
    benchmark = spark.createDataFrame([(1, "one two three four five"), (2, "yes"), (3, "")], "item_id long, text string")
    found = {tuple(row) for row in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {(0, 1, 1, 5, 1), (2, 2, 1, 1, 0), (4, 1, 2, 5, 0)}


def test_stages_keep_clean_texts_that_share_an_id(spark):
    english = "the cat and the dog were in the house with them"
    passage = words(7, 30)
    rows = [(k, f"{english} {k}", "en", "a") for k in range(20)] + [(None, "", "en", "a"), (None, english, "en", "a"), (3, None, "en", "a")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "")
    assert sorted(row.text for row in kept.collect()) == sorted([*[f"{english} {k}" for k in range(20)], english])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = [(None, words(8, 40)), (5, words(9, 40)), (5, None)]
    docs = spark.createDataFrame([*clean, (None, passage), (5, passage)], "doc_id long, text string")
    assert set(map(tuple, decontaminate.drop_contaminated(docs, benchmark).collect())) == set(clean)


def test_tokens_round_trip(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    texts = ["", None, "a  b\n c", "don't stop, ½ x² 中文 <|endoftext|>", "a<|endoftext|>b <|endoftext|> c", words(1, 500)]
    token_store.write_tokens(table(spark, texts), str(tmp_path / "store"), tokenizer)
    whole, start = Tokenizer.from_str(tokenizer), 0
    for row, text in zip(token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect(), texts, strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_model_beats_single_words_on_held_out_text(spark):
    chosen = random.Random(2)
    pairs = [("in", "deed"), ("all", "right"), ("of", "course")]
    texts = [" ".join(word for _ in range(40) for word in chosen.choice(pairs)) for _ in range(60)]
    docs = table(spark, [*texts, None])
    rows = backoff_model.score_texts(docs.select("doc_id", "text"), docs.filter("doc_id < 40")).toPandas()
    held_out = rows[(rows["doc_id"] >= 40) & (rows["doc_id"] < 60)]
    assert held_out["score"].sum() > 0.7 * held_out["base_score"].sum()


def test_model_counts_rare_sequences(spark):
    """A pair and a triple that occur once in 400,000 words, against the formula worked by hand."""
    docs = spark.createDataFrame([(0, "Rare pair here"), (1, None)], "doc_id long, text string")
    training = spark.createDataFrame([(" ".join(["x"] * 4000),)] * 100 + [("rare pair here",)], "text string")
    found = {r.doc_id: r for r in backoff_model.score_texts(docs, training).collect()}
    total = 400_000 + 100 + 4
    alone = [(n + 0.5) / (total + 0.5 * 6) for n in (1, 1, 1, 101)]
    pairs = [(1 + 50 * p) / 51 for p in alone[1:]]
    triples = [(1 + 50 * p) / 51 for p in pairs[1:]]
    assert (found[0].n_tokens, found[0].n_known, found[0].train_tokens, found[1].n_tokens) == (4, 4, total, 1)
    assert found[0].base_score == pytest.approx(np.log10(alone).sum())
    assert found[0].score == pytest.approx(np.log10([alone[0], pairs[0], *triples]).sum())
    picked = backoff_model.score_texts(training.withColumn("long", F.length("text") > 20), "long").filter("not long").first()
    assert (picked.n_tokens, picked.n_known, picked.train_tokens) == (4, 1, 400_100)


def test_automaton_follows_failure_arcs():
    """Probabilities by recursion over counted sequences; the longest text takes several readers."""
    chosen = random.Random(8)
    texts = [" ".join(chosen.choices("abcdefgh", [9, 7, 5, 3, 2, 1, 1, 1], k=k)) for k in (0, 1, 2, 3, 255, 256, 900, 40)]
    lines = [tuple([*text.split(), "."]) for text in texts]
    trained, counts = lines[:6], Counter()
    for line in trained:
        counts.update(line[k : k + size] for size in (1, 2, 3) for k in range(len(line) - size + 1))
    total, distinct = sum(map(len, trained)), len({word for line in trained for word in line})

    def chance(sequence):
        if len(sequence) == 1:
            return (counts[sequence] + 0.5) / (total + 0.5 * (distinct + 1))
        return (counts[sequence] + 50 * chance(sequence[1:])) / (counts[sequence[:-1]] + 50)

    hashes, numbers, lengths = backoff_model.tokens(pa.array(texts))
    keys, ends, where = backoff_model.sequences(hashes, numbers, lengths)
    of_training = np.repeat(np.arange(len(texts)) < 6, lengths)
    known = np.bincount(where, weights=np.concatenate([of_training[k] for k in ends]), minlength=len(keys))
    found = backoff_model.Automaton(known, ends, where, total, distinct).read(lengths)
    assert found == pytest.approx([sum(np.log10(chance(line[max(0, k - 2) : k + 1])) for k in range(len(line))) for line in lines])


def test_distinct_keys_that_share_upper_bits():
    chosen = np.random.default_rng(3)
    keys = chosen.integers(0, 40, 5000).astype(np.uint64) << np.uint64(11) | chosen.integers(0, 3, 5000).astype(np.uint64)
    for found, expected in zip(backoff_model._distinct(keys), np.unique(keys, return_inverse=True), strict=True):
        assert (found == expected).all()


def test_languages(spark):
    english, german = "the cat and the dog were in the house with them", "der hund und die katze waren in dem haus mit ihnen"
    rows = [(k, (english, german)[k % 2], ("en", "de")[k % 2], "http://x.example.de/a") for k in range(40)] + [(40, german, None, None), (41, None, "en", None)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string, declared string, address string")).collect()}
    assert (found[0].language, found[1].language, found[40].language, found[41].language, found[41].accepted) == ("en", "de", "de", None, False)


def test_rare_languages_are_known(spark):
    english, danish = "the cat and the dog were in the house with them", "katten og hunden var i huset sammen med dem og os"
    rows = [(k, english, "en", "a") for k in range(2000)] + [(k, danish, "da", "a") for k in range(2000, 2008)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, declared string, address string"))
    assert {(r.language, r.accepted) for r in found.filter("doc_id >= 2000").collect()} == {("da", True)}
    assert {r.language for r in found.filter("doc_id < 2000").collect()} == {"en"}


def test_personal_data_spans():
    text = "é a@b.org, 4111 1111 1111 1111 or 4111 1111 1111 1112, 10.0.0.256, 10.0.0.1, +1 (555) 555-1234"
    assert [(kind, text[start:end]) for kind, start, end, _ in personal_data.find_spans(text)] == [
        ("email", "a@b.org"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 555-1234")
    ]


def test_sketches_recover_differences():
    lines = [words(k, 12) for k in range(40)]
    one, other = "\n".join(lines), "\n".join([*lines[:39], "new"])
    assert paragraph_sketch.compare(paragraph_sketch.fingerprint(one), paragraph_sketch.fingerprint(one)) == 1.0
    assert 0.9 < paragraph_sketch.compare(paragraph_sketch.fingerprint(one), paragraph_sketch.fingerprint(other)) < 1.0
    assert paragraph_sketch.compare(paragraph_sketch.fingerprint(one), paragraph_sketch.fingerprint("")) == 0.0


def test_sketches_count_all_of_a_very_long_line():
    for line in ("x" * 200_000, "x" * 70_000 + ". " + "y" * 90_000, "word, " * 30_000):
        pieces = paragraph_sketch.PIECE.findall(line)
        assert "".join(pieces) == line
        assert sum(paragraph_sketch.digests(line).values()) == len(line)


def test_main_text_of_page():
    page = "<body><nav>menu</nav><article><h1>A &amp; B</h1><p>one  <b>two<p>three</article><div class='comments'>no</div><footer>end</footer>"
    assert [text for _, text, _ in page_text.blocks(page)] == ["A & B", "one two", "three"]


@pytest.mark.parametrize("operator", [mixture.mix_sources, near_duplicates.near_duplicates, repeated_spans.remove_repeats, personal_data.personal_data, paragraph_sketch.compare_with_edits])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("count", [0, 60])
def test_pipeline_runs_whole(spark, tmp_path, count):
    """Extra columns that bear names used inside, nulls, copies, and a table without rows."""
    english = "the cat and the dog were in the house with them and "
    rows = [(k, english + words(k % 40, 40), "en", "ab"[k % 2], 1, 2, 3) for k in range(count)] + [(None, None, None, None, 1, 2, 3)] * min(count, 1)
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _copies int, _doc_id int, _source int")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, english + words(3, 40))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(row.doc_id % 40 != 3 for row in found)
    assert (len({row.doc_id for row in found}) > 30) == bool(count)
