"""How unevenly an edition's article edits are spread over its registered editors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def wiki_edit_concentration(reg_edits: DataFrame) -> DataFrame:
    """wiki, editors, revisions, half_editors, top_share, gini from ``article_reg_edits`` rows.

    ``half_editors`` are the fewest editors who made at least half of all revisions,
    ``top_share`` is the share of the most active 1%, rounded up. Editors with equally many
    edits are handled as one row with their number: an edition has far fewer such
    rows than editors (at most the square root of twice its revisions), so no edition's editors are
    sorted, and ranks and running sums are exact whatever the order among equals.
    """
    edits = reg_edits.groupBy("wiki", "contributor").agg(F.sum("num_revisions").alias("x"))
    equal = edits.groupBy("wiki", "x").agg(F.count("*").alias("c"))
    wiki = Window.partitionBy("wiki")
    above = wiki.orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, -1)
    x, c, n, total = (F.col(name) for name in ("x", "c", "editors", "revisions"))
    ranked = equal.withColumns(
        {
            "editors": F.sum("c").over(wiki),
            "revisions": F.sum(x * c).over(wiki),
            "more": F.coalesce(F.sum("c").over(above), F.lit(0)),
            "made": F.coalesce(F.sum(x * c).over(above), F.lit(0)),
        }
    )
    # How many editors of a row are needed to reach half, and how many belong to the top 1%.
    missing = F.ceil(total / 2) - F.col("made")
    needed = F.when(missing > 0, F.least(c, F.ceil(missing / x))).otherwise(0)
    top = F.greatest(F.lit(0), F.least(c, F.ceil(n / 100) - F.col("more")))
    # Ranks from below of a row's editors run from n - more - c + 1 to n - more; twice their sum is whole.
    ranks = c * (2 * (n - F.col("more")) - c + 1)
    summed = ranked.groupBy("wiki", "editors", "revisions").agg(
        F.sum(needed).cast("bigint").alias("half_editors"), F.sum(top * x).alias("top"), F.sum(x.cast("decimal(38,0)") * ranks).alias("ranked")
    )
    gini = F.col("ranked").cast("double") / (n * total) - (n + 1) / n
    return summed.select(
        "wiki", "editors", "revisions", "half_editors", (F.col("top") / total).alias("top_share"), F.when(n == 1, 0.0).otherwise(gini).alias("gini")
    )


#: The same result over article_reg_edits, one row per editor, as DuckDB SQL.
WIKI_EDIT_CONCENTRATION_SQL = """
WITH edits AS (SELECT wiki, contributor, sum(num_revisions) AS x FROM reg_edits GROUP BY ALL),
ranked AS (
  SELECT wiki, x,
    row_number() OVER (PARTITION BY wiki ORDER BY x, contributor) AS i,
    row_number() OVER (PARTITION BY wiki ORDER BY x DESC, contributor DESC) AS down,
    sum(x) OVER (PARTITION BY wiki ORDER BY x DESC, contributor DESC ROWS UNBOUNDED PRECEDING) AS made,
    count(*) OVER (PARTITION BY wiki) AS n, sum(x) OVER (PARTITION BY wiki) AS total
  FROM edits)
SELECT wiki, n AS editors, total::BIGINT AS revisions,
  (min(down) FILTER (WHERE made * 2 >= total)) AS half_editors,
  (sum(x) FILTER (WHERE down <= ceil(n / 100)))::DOUBLE / total::DOUBLE AS top_share,
  CASE WHEN n = 1 THEN 0.0 ELSE 2 * sum(i * x)::DOUBLE / (n * total)::DOUBLE - (n + 1) / n END AS gini
FROM ranked GROUP BY wiki, n, total
"""
