"""Checks of raw rows against the rules of the stored tables. All rows are made up for the tests."""

from __future__ import annotations


def test_constraint_checks_of_larger_tables_use_more_tasks(spark, monkeypatch):
    """Violations are found, and keys are not counted ahead of the shuffle by tasks that hold all of theirs."""
    from editscape.operators.quality import revision_violations

    monkeypatch.setattr("editscape.session.TASK_ROWS", 20)
    pages = spark.createDataFrame([("w", page, 0) for page in range(200)], "wiki string, page_id long, ns int")
    rows = [("w", k % 200, k, "2020-01-01T00:00:00Z") for k in range(600)] + [("w", 7, 7, "2020-01-01T00:00:00Z"), ("w", 999, 1, None)]
    found = revision_violations(pages, spark.createDataFrame(rows, "wiki string, page_id long, rev_id long, rev_timestamp string"))
    assert {tuple(r)[2:] for r in found.collect()} == {("duplicate", 7, 7, 2), ("null_ns", 999, 1, 1), ("null_rev_timestamp", 999, 1, 1)}
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
