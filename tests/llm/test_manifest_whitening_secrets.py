"""Manifest, whitening and secret scan against brute force. All texts, vectors and secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from editscape.llm import manifest, secret_scan, whitening


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][k : k + 2]) for k in range(0, len(found[-1]), 2)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[tuple[str | None, bool]]:
    found = []
    for nodes in tree[:-1]:
        other = place ^ 1
        found.append((nodes[other] if other < len(nodes) else None, bool(place & 1)))
        place >>= 1
    return found


@pytest.mark.parametrize("height", range(1, 8))
def test_every_node_has_its_own_address(height):
    places = np.concatenate([manifest.address(height, depth, np.arange(1 << depth)) for depth in range(height)])
    assert sorted(places.tolist()) == list(range((1 << height) - 1))
    if height == 4:  # the top two levels come first, then each subtree below them
        assert manifest.address(4, 2, np.arange(4)).tolist() == [3, 6, 9, 12]


def test_proofs_match_brute_force(spark):
    """Groups of one row, of an odd number, and of more than one block, with nulls and an extra column that has a result's name."""
    rows = [(k, group, "x" * (k % 3) or None, k) for group, count in (("a", 9001), ("é", 5), ("z", 1), (None, 3)) for k in range(count)]
    docs = spark.createDataFrame(rows, "id long, kind string, text string, root int").repartition(7)
    leaf = manifest.row_digest("id", "kind", "text")
    found = manifest.with_proofs(docs.withColumn("leaf", leaf), "kind", "id").withColumn("folded", manifest.folded_root("leaf")).collect()
    trees = {group: levels([digest(*map(field, row[:3])) for row in rows if row[1] == group]) for group in (None, "a", "z", "é")}
    top = levels([tree[-1][0] for tree in trees.values()])
    assert len(found) == len(rows)
    for row in found:
        proof = siblings(trees[row.kind], row.id) + siblings(top, list(trees).index(row.kind))
        assert (row.leaf, row.subroot, row.root, row.folded) == (trees[row.kind][0][row.id], trees[row.kind][-1][0], top[-1][0], top[-1][0])
        assert [(step.digest, step.before) for step in row.siblings if step.digest] == [step for step in proof if step[0]]


def test_changed_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a")] * 3 + [(None, "b"), (2, None)], "id long, text string").withColumn("leaf", manifest.row_digest("id", "text"))
    found = manifest.with_proofs(docs.withColumn("one", F.lit(None).cast("string")), "one", "id")
    checked = found.select((manifest.folded_root("leaf") == F.col("root")).alias("right"), (manifest.folded_root(manifest.row_digest("id", F.lit("c"))) == F.col("root")).alias("changed"))
    assert [tuple(row) for row in checked.collect()] == [(True, False)] * 5
    assert manifest.with_proofs(docs.limit(0), "text", "id").count() == 0


def test_eigenvectors_of_close_and_equal_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(12, 12)))[0]
    values = np.array([9, 4 + 1e-9, 4, 4 - 1e-9, 2, 2, 2, 1, 1e-3, 1e-6, 0, 0])
    symmetric = (turn * values) @ turn.T
    found, vectors = whitening.eigenvectors((symmetric + symmetric.T) / 2)
    assert np.abs(found - values).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-15 * 12
    assert np.abs(symmetric @ vectors - vectors * found).max() < 1e-14
    assert np.abs(np.abs((turn.T @ vectors)[:4, :4]) - np.eye(4)).max() < 1e-5  # told apart at a gap of 1e-9


def test_whitened_vectors_match_brute_force(spark):
    chosen = np.random.default_rng(2)
    vectors = (chosen.normal(size=(300, 5)) * [3, 2, 1, 0.5, 0.2]).astype(np.float32)
    rows = [(k, vector.tolist(), 7) for k, vector in enumerate(vectors)] + [(None, vectors[0].tolist(), 7)] * 50
    odd = [(1000, None, 7), (1001, [1.0, None, 1.0, 1.0, 1.0], 7), (1002, [float("nan")] * 5, 7), (1003, [float("inf")] * 5, 7), (1004, [], 7), (1005, [1.0], 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component int")
    found = whitening.whiten(table, components=3).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 350 * 3 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-12
    known = found[found["vec_id"].notna()].sort_values(["component", "vec_id"])
    assert (known["deviation"].to_numpy()[:300] == ((n * x - total) ** 2).sum(axis=1)).all()
    for component in range(3):
        white = known["whitened"].to_numpy().reshape(3, 300)[component]
        expected = (x - total / n) @ turn[:, -1 - component] / np.sqrt(values[-1 - component])
        assert min(np.abs(white - expected).max(), np.abs(white + expected).max()) < 1e-8
    assert known["explained"].iloc[0] == pytest.approx(values[-1] / values.sum())


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The three base kinds as plain patterns, checked after matching."""
    name = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word) for word in ("password", "passwd", "secret", "token", "api_?key"))
    found = [("assign", m.start(), m.end()) for m in re.finditer(rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return found + [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def test_base_spans_match_plain_patterns():
    chosen = random.Random(5)
    parts = ["password", "PassWd", "secret", "toKen", "tolKen", "api_key", "APIkey", "=", ": ", ' = "', "'", "AKIA", "AB12" * 4, "0f" * 8, "0123456789abcde", "é", " ", "a.b-c_d=", "x"]
    for _ in range(3000):
        text = "".join(chosen.choices(parts, k=12))
        assert secret_scan.base_spans(text) == plain_spans(text)


def test_random_strings_are_found_and_words_left_alone(spark):
    chosen = random.Random(6)
    letters = string.ascii_letters + string.digits + "+/"
    words = ["".join(chosen.choices("etaoinshrdlu", weights=[12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3], k=chosen.randint(2, 9))) for _ in range(2000)]
    planted = {k: "".join(chosen.choices(letters, k=chosen.choice([32, 44, 60]))) for k in range(0, 300, 10)}
    rows = []
    for k in range(300):
        text = " ".join(chosen.choices(words, k=120)) + " internationalization_of_names some/path/to/the/file "
        rows.append((k, text + planted.get(k, "") + " é end", 1))
    rows += [(None, None, 1), (400, "", 1), (401, "é token=abcdefghijkl", 1)]
    found = {row.doc_id: row.spans for row in secret_scan.secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()}
    assert len(found) == len(rows)
    assert [(s.kind, s.start, s.end) for s in found[401]] == [("assign", 2, 20)]
    caught = {k for k, secret in planted.items() if ("random", rows[k][1].index(secret), rows[k][1].index(secret) + len(secret)) in [tuple(s) for s in found[k]]}
    assert len(caught) >= 28
    assert not any(found[k] for k in found if k not in planted and k != 401)
    assert secret_scan.secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
