"""Controversy operators against hand-worked cases and a model of the definition."""

from __future__ import annotations

import collections
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from editscape.operators.controversy import Controversy
from editscape.plans.relations import WikiData


def score_by_definition(revs):
    """Score and revert events of one page, straight from the definition.

    ``revs`` is a list of (editor, hash or None) in document order. An editor who
    replaces a text reverts whoever replaced the same text last.
    """
    replaced = [(text, editor) for (_, text), (editor, _) in itertools.pairwise(revs) if text is not None]
    events = []
    for k, (text, editor) in enumerate(replaced):
        earlier = [who for seen, who in replaced[:k] if seen == text]
        events += [(editor, earlier[-1])] if earlier else []
    edits = [editor for editor, _ in revs]
    pairs = []
    for a, b in itertools.combinations(sorted(set(edits)), 2):
        there, back = events.count((a, b)), events.count((b, a))
        if there and back:
            pairs.append((there + back, min(edits.count(a), edits.count(b)), {a, b}))
    if not pairs:
        return 0, events
    top = max((n, weight) for n, weight, _ in pairs)
    total = sum(n * weight for n, weight, _ in pairs) - top[0] * top[1]
    return total * len(set().union(*(both for _, _, both in pairs))), events


HAND_CASES = {
    "no reverts": ("A:p B:q C:r", 0),
    "alternating war": ("A:x B:y A:x B:y A:x B:y", 0),
    "shared editor": ("A:s A:s B:s A:s B:s C:s B:s", 6),
    "disjoint pairs": ("A:x B:y A:x C:y D:x B:y A:x C:y", 8),
    "tied top pair": ("A:s A:s B:s B:s A:s C:s A:s", 6),
    "hidden editor": ("A:s A:s B:s A:s B:s ?:s B:s", 6),
    "empty hash": ("A:s A:s B:s A:s B:s C:- B:s", 0),
    "page starts fresh": ("C:s B:s C:s A:s C:s A:s", 0),
}


def _history(spark, pages):
    """History rows for pages given as lists of (editor, hash); '' editors are hidden, digits are user ids."""
    rows = []
    for page, revs in enumerate(pages):
        for i, (editor, h) in enumerate(revs):
            contributor = int(editor) if editor.isdigit() else None
            ip = None if editor == "" or editor.isdigit() else editor
            rows.append(("w", 0, page, i * 3 + 1, page * 1000 + i, contributor, ip, h))
    return spark.createDataFrame(
        rows, "wiki string, ns int, page bigint, seq bigint, revision bigint, contributor bigint, ip string, sha1 string"
    )


def _parse(spec):
    out = []
    for tok in spec.split():
        e, h = tok.split(":")
        out.append(("" if e == "?" else e, None if h == "-" else h))
    return out


def test_hand_cases(spark):
    cases = list(HAND_CASES.values())
    pages = [_parse(spec) for spec, _ in cases]
    scores = {r.page: r.controversy_score for r in Controversy(_history(spark, pages), block=2).page_scores.collect()}
    for page, (_, expected) in enumerate(cases):
        assert scores.get(page, 0) == expected


editor = st.sampled_from(["A", "B", "C", "", "7", "10.0.0.1"])
digest = st.sampled_from(["h1", "h2", "h3", None])
page = st.lists(st.tuples(editor, digest), min_size=0, max_size=25)


@settings(max_examples=15, deadline=None)
@given(st.lists(page, min_size=1, max_size=6), st.sampled_from([1, 2, 4, 1024]))
def test_windows_match_sequential_model(spark, pages, block):
    tables = Controversy(_history(spark, pages), block=block)
    scores = {r.page: r.controversy_score for r in tables.page_scores.collect()}
    events = collections.defaultdict(list)
    for r in tables.revert_events.orderBy("page", "seq").collect():
        events[r.page].append((r.reverter, r.reverted))
    for p, revs in enumerate(pages):
        want_score, want_events = score_by_definition(revs)
        assert scores.get(p, 0) == want_score
        assert events.get(p, []) == want_events


def test_editor_revert_involvement_hand_case(spark):
    from editscape.operators.controversy import editor_revert_involvement

    pair_counts = spark.createDataFrame(
        [
            ("aw", 1, "A", "B", 2), ("aw", 1, "B", "A", 1), ("aw", 1, "A", "A", 1),
            ("aw", 2, "A", "C", 1), ("aw", 2, "C", "A", 3), ("aw", 2, "", "A", 1),
            ("bw", 1, "A", "B", 1),
        ],
        "wiki string, page long, reverter string, reverted string, n long",
    )
    pairs = spark.createDataFrame(
        [("aw", 1, "A", "B", 3, 2), ("aw", 2, "A", "C", 4, 1)],
        "wiki string, page long, a string, b string, n long, w long",
    )
    got = {tuple(r) for r in editor_revert_involvement(pair_counts, pairs).collect()}
    assert got == {
        ("aw", "A", 4, 6, 2, 2),
        ("aw", "B", 1, 2, 1, 1),
        ("aw", "C", 3, 1, 1, 1),
        ("bw", "A", 1, 0, 0, 0),
        ("bw", "B", 0, 1, 0, 0),
    }


def test_relations_of_one_history_start_from_its_stored_rows(spark, tmp_path):
    """Controversy relations and page statistics don't derive the history from the dump again."""
    contributor = "struct<id:bigint,username:string,ip:string>"
    spark.createDataFrame([("w", 1, 0)], "wiki string, page_id long, ns int").write.parquet(str(tmp_path / "dump_pages.parquet"))
    revisions = [("w", 1, k, k, "2020-01-01T00:00:00Z", (k % 2, None, None), "ab"[k % 2]) for k in range(6)]
    schema = f"wiki string, page_id long, seq long, rev_id long, rev_timestamp string, contributor {contributor}, sha1 string"
    spark.createDataFrame(revisions, schema).write.parquet(str(tmp_path / "dump_revisions.parquet"))
    data = WikiData(spark, str(tmp_path))
    relations = [data.controversy.revert_events, data.controversy.editor_edit_counts, data.page_stats]
    assert [relation.count() for relation in relations] == [3, 2, 1]
    assert not [path for relation in relations for path in relation.inputFiles() if "dump_revisions" in path]


def test_only_shared_previous_values_are_kept(spark):
    """Rows whose previous value is unique in their page are left out, unless the page spans several blocks."""
    from editscape.operators.ordered import shared_previous

    rows = spark.createDataFrame([(1, k, text) for k, text in enumerate("xaxb")] + [(2, 0, "x"), (2, 1, "c")], "page int, seq int, text string")
    whole = shared_previous(rows, ["page"], "seq", "text", block=8)
    assert {tuple(r) for r in whole.select("page", "seq", "prev_text").collect()} == {(1, 1, "x"), (1, 3, "x")}
    cut = shared_previous(rows, ["page"], "seq", "text", block=1)
    assert {(r.page, r.seq) for r in cut.collect()} == {(1, 1), (1, 2), (1, 3), (2, 1)}


def test_history_moves_revisions_once(spark):
    """Dropping copies and joining pages share one shuffle of the revisions, also with more pages than can be broadcast."""
    from editscape.operators.revisions import revision_history

    pages = spark.createDataFrame([("w", 1, 0)], "wiki string, page_id long, ns int")
    revisions = spark.createDataFrame(
        [("w", 1, 1, 1, "2020-01-01T00:00:00Z", (None, "10.0.0.1"), "a")] * 2,
        "wiki string, page_id long, seq long, rev_id long, rev_timestamp string, contributor struct<id:bigint,ip:string>, sha1 string",
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = revision_history(pages, revisions)
        plan = history._jdf.queryExecution().executedPlan().toString()
        assert history.count() == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("REPARTITION_BY_COL" in line for line in moved) == 1
    assert len(moved) <= 3  # one of the revisions, the others of the pages


def test_stored_history_numbers_texts_within_their_page(spark):
    """Equal texts of a page share a number, hidden ones stay null, and scores are those of the hashes."""
    from editscape.operators.revisions import number_texts

    history = _history(spark, [_parse("A:s A:s B:s A:s B:s C:s B:s"), _parse("A:x B:- C:s D:x")])
    numbered = number_texts(history)
    assert [r.sha1 for r in numbered.where("page = 1").orderBy("seq").collect()] == [1, None, 7, 1]
    scores = [Controversy(rows).page_scores.collect() for rows in (history, numbered)]
    assert scores[0] == scores[1] and scores[0][0].controversy_score == 6


def test_larger_tables_are_dealt_over_more_tasks(spark, tmp_path, monkeypatch):
    """Pages of a large history don't pile up in the tasks that the session's shuffles have."""
    monkeypatch.setattr("editscape.session.TASK_ROWS", 20)
    spark.createDataFrame([("w", page, 0) for page in range(200)], "wiki string, page_id long, ns int").write.parquet(str(tmp_path / "dump_pages.parquet"))
    revisions = [("w", k % 200, k, k, "2020-01-01T00:00:00Z", (1, None), "a") for k in range(600)]
    schema = "wiki string, page_id long, seq long, rev_id long, rev_timestamp string, contributor struct<id:bigint,ip:string>, sha1 string"
    spark.createDataFrame(revisions, schema).write.parquet(str(tmp_path / "dump_revisions.parquet"))
    history = WikiData(spark, str(tmp_path)).history
    assert history.count() == 600
    assert history.select(F.spark_partition_id()).distinct().count() > 20


def test_numbered_texts_tell_what_was_replaced(spark):
    """Only texts that a page has more than once can be restored; reverts are those found from the hashes."""
    from editscape.operators.revisions import number_texts

    history = _history(spark, [_parse("A:x B:y A:x C:- B:y A:z ?:x"), _parse("A:x B:y")])
    numbered = number_texts(history)
    assert [r.replaced for r in numbered.orderBy("page", "seq").collect()] == [None, 1, 4, 1, None, 4, None, None, None]
    events = [sorted(map(tuple, Controversy(rows).revert_events.collect())) for rows in (history, numbered)]
    assert events[0] == events[1] and len(events[0]) == 2
