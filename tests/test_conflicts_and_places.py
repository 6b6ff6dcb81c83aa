"""Yearly scores, linked conflicts, undone edits, near places and edit concentration against plain definitions.

All histories and places are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random

import duckdb
import pytest

from editscape.operators.concentration import WIKI_EDIT_CONCENTRATION_SQL, wiki_edit_concentration
from editscape.operators.controversy import Controversy
from editscape.operators.linked_conflicts import components, linked_conflicts
from editscape.operators.near_places import EARTH_RADIUS_KM, near_places
from editscape.operators.rollups import country_edit_balance
from editscape.operators.undone_edits import country_undone_edits, undone_revisions
from editscape.operators.yearly_controversy import yearly_controversy_scores


def make_history(spark, pages):
    """History rows for pages given as lists of (editor, hash, year); letters stand for addresses, '' for hidden editors."""
    rows = []
    for page, revisions in enumerate(pages):
        for k, (editor, text, year) in enumerate(revisions):
            rows.append(("w", 0, page, 5 * k + 2, 1000 * page + k, None, editor or None, f"{year}-06-01 00:00:00", text))
    typed = "wiki string, ns int, page long, seq long, revision long, contributor long, ip string, timestamp string, sha1 string"
    return spark.createDataFrame(rows, typed).selectExpr("* except (timestamp)", "cast(timestamp as timestamp_ntz) as timestamp")


def random_pages(seed: int, count: int):
    chosen = random.Random(seed)
    pages = []
    for _ in range(count):
        year, revisions = 2001, []
        for _ in range(chosen.randint(1, 40)):
            year += chosen.choice([0, 0, 0, 1, 2])
            backdated = year - chosen.choice([0, 0, 0, 3])
            revisions.append((chosen.choice(["a", "b", "c", ""]), chosen.choice(["x", "y", "z", None]), backdated))
        pages.append(revisions)
    return pages


def test_yearly_scores_equal_those_of_each_prefix(spark):
    pages = random_pages(1, 12)
    prefixes, keys = [], []
    for page, revisions in enumerate(pages):
        years = [year for _, _, year in revisions]
        for year in range(min(years), max(years) + 1):
            prefixes.append(list(itertools.takewhile(lambda one, year=year: one[2] <= year, revisions)))
            keys.append((page, year))
    scores = {keys[r.page]: r.controversy_score for r in Controversy(make_history(spark, prefixes)).page_scores.collect()}
    expected = {(*key, score, score - scores.get((key[0], key[1] - 1), 0)) for key, score in scores.items() if score}
    found = yearly_controversy_scores(make_history(spark, pages), block=4).collect()
    assert {(r.page, r.year, r.controversy_score, r.change) for r in found} == expected and len(found) == len(expected)


def test_score_of_quiet_years_and_backdated_revisions(spark):
    """Three editors restore one text in turn; the war of 2003 goes on in 2006 under a backdated time."""
    war = [(editor, "s", 2003) for editor in "aababcb"] + [("d", "t", 2006), ("e", "u", 2002)]
    found = yearly_controversy_scores(make_history(spark, [war])).orderBy("year").collect()
    assert [(r.year, r.controversy_score, r.change) for r in found] == [(2003, 6, 6), (2004, 6, 0), (2005, 6, 0), (2006, 6, 0)]


def test_components_of_chains_stars_and_rings(spark):
    chosen = random.Random(3)
    chain = [(k, k + 1) for k in range(100, 400)]
    star = [(1000, k) for k in range(1001, 1100)]
    ring = [(2000 + k, 2000 + (k + 1) % 50) for k in range(50)]
    names = list({node for edge in chain for node in edge})
    mixed = dict(zip(names, chosen.sample(names, len(names)), strict=True))  # neighbours in the chain have unrelated ids
    edges = [("a", mixed[u], mixed[v]) for u, v in chain] + [("a", u, v) for u, v in star + ring] + [("b", 100, 1000), ("b", 7, 7)]
    chosen.shuffle(edges)
    found = {(r.wiki, r.node): r.root for r in components(spark.createDataFrame(edges, "wiki string, node long, other long"), ["wiki"]).collect()}
    expected = {("a", node): 100 for node in names} | {("a", node): 1000 for node in range(1000, 1100)} | {("a", node): 2000 for node in range(2000, 2050)}
    assert found == expected | {("b", 100): 100, ("b", 1000): 100}


def test_linked_conflicts_hand_case(spark):
    """1-2-3 form a chain; 4 and 5 share only the hidden editor; the same editor in another edition links nothing."""
    pairs = [("w", 1, "a", "b"), ("w", 2, "b", "c"), ("w", 3, "c", "d"), ("w", 3, "", "c"), ("w", 4, "", "x"), ("w", 5, "", "y"), ("v", 9, "a", "x")]
    found = linked_conflicts(spark.createDataFrame(pairs, "wiki string, page long, a string, b string"))
    assert {tuple(r) for r in found.collect()} == {
        ("w", 1, 1, 3, 5), ("w", 2, 1, 3, 5), ("w", 3, 1, 3, 5), ("w", 4, 4, 1, 2), ("w", 5, 5, 1, 2), ("v", 9, 9, 1, 2)
    }


@pytest.mark.parametrize("block", [3, 1024])
def test_undone_revisions_match_definition(spark, block):
    pages = random_pages(4, 40)
    expected = {}
    for page, revisions in enumerate(pages):
        texts = [text for _, text, _ in revisions]
        for k, text in enumerate(texts):
            expected[1000 * page + k] = bool({t for t in texts[:k] if t and t != text} & set(texts[k + 1 :]))
    assert {r.revision: r.undone for r in undone_revisions(make_history(spark, pages), block).collect()} == expected


def test_undone_edits_count_in_every_country(spark):
    history = make_history(spark, [[("a", "x", 2001), ("b", "y", 2001), ("c", None, 2001), ("a", "x", 2001)]])
    anon = spark.createDataFrame([("w", 0, 0, "AA"), ("w", 0, 1, "BB"), ("w", 0, 2, None), ("w", 0, 3, "BB")], "wiki string, page long, revision long, iso2 string")
    places = spark.createDataFrame([("w", 0, 1), ("w", 0, 2), ("w", 8, 1)], "wiki string, page long, gid int")
    assert {tuple(r) for r in country_undone_edits(anon, history, places).collect()} == {
        ("w", gid, *rest) for gid in (1, 2) for rest in (("AA", 1, 0, 0.0), ("BB", 2, 1, 0.5), (None, 1, 1, 1.0))
    }


def distance(one, other) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, place) for place in (one, other))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(half))


def test_near_places_match_brute_force(spark):
    """Places around both poles, the 180-degree meridian and the equator, many of them shared by editions."""
    chosen = random.Random(5)
    centres = [(89.99, 0), (-89.98, 120), (0.02, 179.97), (10, -179.99), (48.2, 16.3), (90, 0), (90, 77)]
    spots = []
    for lat, lon in centres:
        for _ in range(12):
            near = lat + chosen.uniform(-0.1, 0.1), lon + chosen.uniform(-0.1, 0.1) / max(math.cos(math.radians(lat)), 0.001)
            spots.append((max(-90.0, min(90.0, near[0])), (near[1] + 180) % 360 - 180))
    rows = [(f"{chosen.choice('abc')}wiki", k, *chosen.choice(spots)) for k in range(250)]
    tags = spark.createDataFrame([*rows, ("awiki", 900, 91.0, 0.0), ("awiki", 901, None, 1.0), ("awiki", 902, 5.0, 180.5)], "wiki string, page long, lat double, lon double")
    found = {r.page: r for r in near_places(tags).collect()}
    assert found.keys() == {page for _, page, _, _ in rows}
    for wiki, page, lat, lon in rows:
        near = sorted((round(d, 7), w, p) for w, p, *place in rows if w != wiki and (d := distance((lat, lon), place)) <= 10)
        row = found[page]
        assert row.other_wikis == len({w for _, w, _ in near})
        assert (row.near_wiki, row.near_page) == (near[0][1:] if near else (None, None))
        assert row.distance_km == (pytest.approx(near[0][0], abs=1e-6) if near else None)


def test_edit_concentration(spark):
    """Edits 1, 1, 2, 6 by hand; the rest against SQL that ranks every editor."""
    rows = [("hand", page, editor, n) for page, editor, n in ((1, 1, 1), (1, 2, 1), (2, 3, 2), (1, 0, 4), (3, 0, 2))] + [("one", 1, 5, 3)]
    chosen = random.Random(6)
    rows += [(f"w{w}", page, editor, chosen.choice([1, 1, 2, 3, 50])) for w in range(4) for page in range(3) for editor in range(30 + 150 * w)]
    table = spark.createDataFrame(rows, "wiki string, page long, contributor long, num_revisions long")
    found = {r.wiki: tuple(r) for r in wiki_edit_concentration(table).collect()}
    assert found["hand"] == ("hand", 4, 10, 1, 0.6, pytest.approx(2 * (1 + 2 + 6 + 24) / 40 - 5 / 4))
    assert found["one"] == ("one", 1, 3, 1, 1.0, 0.0)
    reg_edits = table.toPandas()
    expected = duckdb.sql(WIKI_EDIT_CONCENTRATION_SQL).fetchall()
    assert len(reg_edits) and len(expected) == len(found)
    for row in expected:
        assert found[row[0]] == pytest.approx(row)


def test_edit_balance_of_overlapping_countries_and_shared_codes(spark):
    """Page 1 lies in countries 1 and 2, page 2 in 3; 2 and 3 share a code, 4 has none."""
    countries = spark.createDataFrame([(1, "A", "AA"), (2, "B", "BB"), (3, "C", "BB"), (4, "D", "-99"), (5, "E", None)], "gid int, name string, iso_a2 string")
    places = spark.createDataFrame([("w", 1, 1), ("w", 1, 2), ("w", 2, 3)], "wiki string, page long, gid int")
    edits = [("w", 1, "AA", 5), ("w", 1, "BB", 2), ("w", 1, None, 1), ("w", 2, "AA", 7), ("w", 2, "-99", 4), ("w", 3, "AA", 100)]
    table = spark.createDataFrame(edits, "wiki string, page long, iso2 string, num_revisions long")
    found = {r.gid: tuple(r)[3:] for r in country_edit_balance(table, places, countries).collect()}
    assert found == {1: (1, 5, 2, 1, 7, 5), 2: (1, 2, 5, 1, 0, -5), 3: (1, 0, 11, 0, 2, -9), 4: (0, 0, 0, 0, 0, 0), 5: (0, 0, 0, 0, 0, 0)}
