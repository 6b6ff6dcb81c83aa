"""Retention, redirects, shared editors, text growth and hotspots against plain definitions. All rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import pytest

from editscape.operators.country_links import country_shared_editors, country_text_growth
from editscape.operators.hotspots import hexbin_hotspots
from editscape.operators.redirects import merge_redirects
from editscape.operators.retention import editor_retention


def test_retention_matches_definition(spark):
    chosen = random.Random(1)
    rows = [(chosen.choice("vw"), chosen.choice([None, 0, *range(1, 12)]), chosen.choice([2001, 2002, 2004, 2005])) for _ in range(60)]
    table = spark.createDataFrame(rows, "wiki string, contributor long, year int").selectExpr("wiki", "contributor", "make_timestamp_ntz(year, 3, 1, 0, 0, 0) as timestamp")
    known = [row for row in rows if row[1] is not None]
    first = {}
    for wiki, editor, year in known:
        first[wiki, editor] = min(year, first.get((wiki, editor), year))
    latest, expected = max(year for *_, year in known), set()
    for wiki, cohort in {(wiki, year) for (wiki, _), year in first.items()}:
        members = {editor for (w, editor), year in first.items() if (w, year) == (wiki, cohort)}
        edits = [(editor, year) for w, editor, year in known if w == wiki and editor in members]
        for year in range(cohort, latest + 1):
            active, staying = ({e for e, y in edits if test(y)} for test in (lambda y, at=year: y == at, lambda y, at=year: y >= at))
            expected.add((wiki, cohort, year, len(members), len(active), len(staying), sum(y == year for _, y in edits), len(staying) / len(members)))
    assert {tuple(r) for r in editor_retention(table).collect()} == expected


def test_redirects_are_followed_to_their_end(spark):
    """A chain of 20, a circle, a title that two pages bear, a missing one, and an end outside the articles."""
    pages = [("w", 1, 0, "End", None), ("w", 2, 0, "Twice", None), ("w", 3, 0, "Twice", None), ("w", 4, 1, "Talk:End", None)]
    pages += [("w", 100 + k, k % 2, f"R{k}", "End#part" if k == 0 else f"R{k - 1}") for k in range(20)]
    pages += [("w", 200, 0, "A", "B"), ("w", 201, 0, "B", "C"), ("w", 202, 0, "C", "B"), ("w", 203, 0, "D", "Gone"), ("w", 204, 0, "E", "Talk:End")]
    pages += [("w", 205, 0, "F", "Twice"), ("w", 206, 0, "G", "D"), ("v", 300, 0, "H", "End"), ("w", 100, 0, "R0", "End#part")]
    table = spark.createDataFrame(pages, "wiki string, page_id long, ns int, title string, redirect string")
    stats = [("w", 0, 1, "2005", 3), ("w", 0, 119, "2004", 2), ("w", 0, 205, "2003", 5), ("w", 0, 200, "2001", 9)]
    stats = spark.createDataFrame(stats, "wiki string, ns int, page long, created_at string, num_revisions long")
    assert {tuple(r) for r in merge_redirects(table, stats).collect()} == {
        ("w", 1, "End", 20, 20, 3, 5, "2004"), ("w", 2, "Twice", 1, 1, 0, 5, "2003"), ("w", 3, "Twice", 0, 0, 0, 0, None)
    }


def test_shared_editors_match_definition(spark):
    chosen = random.Random(2)
    edits = [(wiki, page, editor, 1) for wiki in "vw" for page in range(12) for editor in chosen.sample(range(8), 3)]
    places = [(wiki, page, gid) for wiki in "vw" for page in range(10) for gid in chosen.sample(range(5), chosen.choice([1, 1, 2]))]
    covers = {gid: {(w, e) for w, p, e, _ in edits for v, q, g in places if (v, q, g) == (w, p, gid)} for gid in range(5)}
    expected = {
        (a, b, len(covers[a]), len(covers[b]), len(both), len(both) / len(covers[a] | covers[b]))
        for a, b in itertools.combinations(range(5), 2) if (both := covers[a] & covers[b])
    }
    found = country_shared_editors(
        spark.createDataFrame(edits, "wiki string, page long, contributor long, num_revisions long"), spark.createDataFrame(places, "wiki string, page long, gid int")
    )
    assert {tuple(r) for r in found.collect()} == expected


def test_text_growth_matches_definition(spark):
    chosen = random.Random(3)
    histories = {}
    for page in range(12):
        year = chosen.choice([2001, 2003])
        histories[page] = []
        for _ in range(chosen.randint(1, 9)):
            year += chosen.choice([0, 0, 1, 2])
            histories[page].append((year - chosen.choice([0, 0, 2]), chosen.choice([None, 10, 50, 200])))
    rows = [("w", page, 3 * k, 100 * page + k, f"{year}-05-05T00:00:00Z", size) for page, found in histories.items() for k, (year, size) in enumerate(found)]
    places = [("w", page, gid) for page in range(12) for gid in ([1], [2], [1, 2])[page % 3]]
    latest, expected = max(year for found in histories.values() for year, _ in found), {}
    for gid in (1, 2):
        before = 0
        for year in range(1999, latest + 1):
            prefixes = [list(itertools.takewhile(lambda row, at=year: row[0] <= at, histories[page])) for _, page, g in places if g == gid]
            alive = [prefix for prefix in prefixes if prefix]
            if alive:
                size = sum(next((s for _, s in reversed(prefix) if s is not None), 0) for prefix in alive)
                expected[gid, year] = (len(alive), size, size - before)
                before = size
    found = country_text_growth(
        spark.createDataFrame([("w", page, 0) for page in histories], "wiki string, page_id long, ns int"),
        spark.createDataFrame(rows + rows[:5], "wiki string, page_id long, seq long, rev_id long, rev_timestamp string, text_bytes long"),
        spark.createDataFrame(places, "wiki string, page long, gid int"),
    )
    assert {(r.gid, r.year): (r.articles, r.text_bytes, r.change) for r in found.collect()} == expected


def test_hotspots_match_definition(spark):
    """A honeycomb of 4 by 4 hexagons whose corners are rounded apart, and one hexagon far away."""
    cells = {}
    for row, column in itertools.product(range(4), range(4)):
        x, y = math.sqrt(3) * (column + row % 2 / 2), 1.5 * row
        corners = [[round(x + math.sin(math.pi * k / 3), 6), round(y + math.cos(math.pi * k / 3), 6)] for k in range(6)]
        cells[4 * row + column] = (x, y, [[[*corners, corners[0]]]])
    cells[99] = (90.0, 0.0, [[[[90.0, 1.0], [91.0, 0.5], [91.0, -0.5], [90.0, -1.0], [89.0, -0.5], [89.0, 0.5], [90.0, 1.0]]]])
    edits = {gid: random.Random(gid).randint(1, 90) for gid in cells if gid % 3}
    hexagons = spark.createDataFrame([("h", gid, rings) for gid, (_, _, rings) in cells.items()], "layer string, gid int, rings array<array<array<array<double>>>>")
    density = spark.createDataFrame([("h", "w", gid, n) for gid, n in edits.items()] + [("h", "v", 1, 5)], "layer string, wiki string, gid int, total_revisions long")
    edits[1] += 5
    values = [edits.get(gid, 0) for gid in cells]
    n, m, s = len(cells), statistics.mean(values), statistics.pstdev(values)
    found = {r.gid: r for r in hexbin_hotspots(hexagons, density).collect()}
    assert len(found) == n
    for gid, (x, y, _) in cells.items():
        near = [other for other, (u, v, _) in cells.items() if other != gid and math.dist((x, y), (u, v)) < 1.8]
        k, total = len(near) + 1, sum(edits.get(other, 0) for other in [gid, *near])
        z = (total - k * m) / (s * math.sqrt((n * k - k * k) / (n - 1)))
        assert (found[gid].revisions, found[gid].neighbours, found[gid].z) == (edits.get(gid, 0), len(near), pytest.approx(z))
