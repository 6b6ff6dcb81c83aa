"""Each query with a DuckDB statement returns exactly the rows that statement states."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from editscape.plans import jobs

RAW_TABLES = ["dump_pages", "dump_revisions", "wiki_catalog", "geotag_dump", "ip_blocks", "boundaries"]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(dataset):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(dataset, t)}.parquet')")
    return con


def test_article_edit_intervals_matches_sql(spark, dataset, duck):
    from editscape.plans.result_sql import ARTICLE_EDIT_INTERVALS_SQL

    df = jobs.article_edit_intervals(spark, dataset)
    expected = duck.execute(ARTICLE_EDIT_INTERVALS_SQL)
    cols = [d[0] for d in expected.description]
    assert _rows(df.select(*cols).collect()) == _rows(expected.fetchall())
