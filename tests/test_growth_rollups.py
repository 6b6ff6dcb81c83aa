"""Growth, tenure and controversy-share rollups on small hand-built relations with odd rows."""

from __future__ import annotations

import datetime as dt

from editscape.operators.rollups import country_controversy_share, edition_growth_by_country, editor_tenure


def _ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def test_edition_growth_by_country(spark):
    placed = spark.createDataFrame(
        [("aw", 1, 10), ("aw", 2, 10), ("aw", 3, 10), ("aw", 4, 20), ("aw", 5, 10), ("bw", 1, 10)],
        "wiki string, page long, gid int",
    )
    stats = spark.createDataFrame(
        [
            ("aw", 0, 1, _ts("2010-05-01 00:00:00"), 3),
            ("aw", 0, 2, _ts("2012-01-01 00:00:00"), 1),
            ("aw", 0, 3, _ts("2010-12-31 23:59:59"), 2),
            ("aw", 0, 4, _ts("2011-01-01 00:00:00"), 1),
            ("aw", 0, 5, None, 1),  # no valid revision time: no year
            ("aw", 1, 6, _ts("2009-01-01 00:00:00"), 1),  # talk page, not placed
            ("bw", 0, 1, _ts("2015-06-01 00:00:00"), 4),
        ],
        "wiki string, ns int, page long, created_at timestamp_ntz, num_revisions long",
    )
    got = {tuple(r) for r in edition_growth_by_country(placed, stats).collect()}
    assert got == {
        ("aw", 10, 2010, 2, 2),
        ("aw", 10, 2012, 1, 3),
        ("aw", 20, 2011, 1, 1),
        ("bw", 10, 2015, 1, 1),
    }


def test_editor_tenure_counts_pages_and_spans(spark):
    history = spark.createDataFrame(
        [
            ("aw", 1, 7, _ts("2005-03-01 10:00:00")),
            ("aw", 1, 7, _ts("2009-03-01 10:00:00")),
            ("aw", 2, 7, _ts("2007-01-01 00:00:00")),
            ("aw", 2, 7, None),
            ("aw", 3, None, _ts("2001-01-01 00:00:00")),  # anonymous: not an editor row
            ("bw", 1, 7, _ts("2020-01-01 00:00:00")),
            ("aw", 4, 0, _ts("2002-02-02 02:02:02")),  # user id 0 is a registered id
        ],
        "wiki string, page long, contributor long, timestamp timestamp_ntz",
    )
    got = {tuple(r) for r in editor_tenure(history).collect()}
    assert got == {
        ("aw", 7, _ts("2005-03-01 10:00:00"), _ts("2009-03-01 10:00:00"), 2005, 2009, 4, 2),
        ("bw", 7, _ts("2020-01-01 00:00:00"), _ts("2020-01-01 00:00:00"), 2020, 2020, 1, 1),
        ("aw", 0, _ts("2002-02-02 02:02:02"), _ts("2002-02-02 02:02:02"), 2002, 2002, 1, 1),
    }


def test_country_controversy_share_sums_editions(spark):
    per_edition = spark.createDataFrame(
        [("aw", 10, 4, 1, 5000, 3000), ("bw", 10, 6, 2, 9000, 4000), ("aw", 99, 2, 0, 0, 0)],
        "wiki string, gid int, num_articles long, num_controv_articles long, total_score long, max_score long",
    )
    countries = spark.createDataFrame([(10, "XA", "Examplia")], "gid int, iso_a2 string, name string")
    got = {tuple(r) for r in country_controversy_share(per_edition, countries).collect()}
    assert got == {(10, "XA", "Examplia", 2, 10, 3, 0.3), (99, None, None, 1, 2, 0, 0.0)}


def test_article_edit_intervals_against_sequential_gaps(spark):
    from editscape.operators.rollups import article_edit_intervals

    rows = [
        ("aw", 1, 1, "2010-01-01 00:00:00"),
        ("aw", 1, 2, "2010-01-01 00:00:10"),
        ("aw", 1, 3, None),  # no valid time: both gaps around it are not counted
        ("aw", 1, 4, "2010-01-01 00:01:00"),
        ("aw", 1, 5, "2010-01-01 00:00:30"),  # backdated: a negative gap
        ("aw", 1, 6, "2010-01-01 00:05:30"),
        ("aw", 2, 7, "2011-05-05 05:05:05"),
        ("bw", 1, 1, "2012-01-01 00:00:00"),
        ("bw", 1, 3, "2012-01-02 00:00:00"),
    ]
    history = spark.createDataFrame(
        [(w, p, s, _ts(t)) for w, p, s, t in rows], "wiki string, page long, seq long, timestamp timestamp_ntz"
    )
    got = {tuple(r) for r in article_edit_intervals(history, block=2).collect()}
    assert got == {
        ("aw", 1, 6, 3, 300, 10),  # gaps 10, -30 and 300
        ("aw", 2, 1, 0, None, None),
        ("bw", 1, 2, 1, 86400, 86400),
    }
