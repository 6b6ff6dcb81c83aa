"""A versioned, append-only store of per-edition relations.

Each write of a relation goes to a fresh folder ``<root>/<relation>/run=<id>/``
partitioned by ``wiki``; a commit log (``<root>/_commits``, appended as
Parquet) then records, per (relation, wiki), the run that holds its current
rows and their count.  Readers take the latest committed run of every
edition.  So replacing an edition's rows never deletes or rewrites earlier
files, an empty new result supersedes old rows (the commit says 0 rows), a
write interrupted before its commit leaves nothing visible, and reloading is
idempotent.  An update may also add rows to an edition: readers then take the
last replacement and every addition after it.  Several relations written
first and committed together become visible at once.  Each commit carries the
relation's schema, so a reopened store can read relations without rows.
Global tables use the same mechanism with ``wiki`` NULL.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from editscape.session import by_edition, new_run_id

COMMIT_SCHEMA = StructType(
    [
        StructField("relation", StringType(), False),
        StructField("wiki", StringType(), True),
        StructField("run", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("committed_ms", LongType(), False),
        StructField("kind", StringType(), False),
        StructField("adds", BooleanType(), True),
        StructField("schema", StringType(), True),
    ]
)

#: The per-edition relations written by an edition load, in load order.
EDITION_RELATIONS = [
    "stored_revisions",
    "page_stats",
    "stored_geo_tags",
    "article_geotags",
    "article_geotag_primary",
    "article_country",
    "article_province",
    "page_controversy",
]
#: Stored beside them: dump tuples that could not be read as geotags.
QUARANTINE = "geotag_quarantine"
#: Commit kind marking an edition whose eight relations are all stored.
EDITION_DONE = "edition_done"


class EditionStore:
    """Per-edition relations under ``root``, replaced by versioned writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # commits -------------------------------------------------------------------------------
    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def commit(self, *written: DataFrame) -> None:
        """Make rows written by ``write`` visible, all of them at once."""
        rows = written[0]
        for more in written[1:]:
            rows = rows.unionByName(more)
        rows.select(*COMMIT_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self.commits_path)

    def live(self, kind: str = "relation") -> DataFrame:
        """Commits whose rows count now: per (relation, wiki) the last replacement and the additions after it."""
        every = Window.partitionBy("relation", "wiki")
        replaced = F.max(F.when(~F.coalesce("adds", F.lit(False)), F.struct("committed_ms", "run"))).over(every)
        commits = self.commits().where(F.col("kind") == kind)
        return commits.withColumn("__last", replaced).where(
            F.col("__last").isNull() | (F.struct("committed_ms", "run") >= F.col("__last"))
        ).drop("__last")

    def current(self, kind: str = "relation") -> DataFrame:
        """relation, wiki, run, rows for each (relation, wiki) of the given kind; ``run`` is that of the last replacement."""
        return self.live(kind).groupBy("relation", "wiki").agg(
            F.min_by("run", F.struct("committed_ms", "run")).alias("run"), F.sum("rows").alias("rows")
        )

    # writes ---------------------------------------------------------------------------------
    def write(self, relation: str, rows: DataFrame, wikis: Iterable[str], run: str | None = None, adds: bool = False, gathered: bool = False) -> DataFrame:
        """Write ``rows`` of the editions ``wikis`` without showing them yet; returns what ``commit`` needs.

        ``rows`` must carry ``wiki``; rows of other editions are not written. With
        ``adds`` they come on top of an edition's stored rows, else they replace them. Rows are moved so that an edition
        has few files, unless they are ``gathered`` by edition already, as rows read from an export are.
        """
        wikis = list(dict.fromkeys(wikis))
        schema = rows.select("wiki", *[c for c in rows.columns if c != "wiki"]).schema
        run = run or new_run_id()
        path = f"{self.root}/{relation}/run={run}"
        keep = rows.where(F.col("wiki").isin(wikis)) if wikis else rows.where(F.lit(False))
        (keep if gathered else by_edition(keep)).write.partitionBy("wiki").parquet(path)
        written = self.spark.read.schema(keep.schema).parquet(path).groupBy("wiki").agg(F.count(F.lit(1)).alias("rows"))
        listed = self.spark.createDataFrame([(w,) for w in wikis], "wiki string")
        return listed.join(written, "wiki", "left").select(
            F.lit(relation).alias("relation"), "wiki", F.lit(run).alias("run"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.lit(int(time.time() * 1000)).cast("bigint").alias("committed_ms"),
            F.lit("relation").alias("kind"), F.lit(adds).alias("adds"), F.lit(schema.json()).alias("schema"),
        )

    def replace(self, relation: str, rows: DataFrame, wikis: Iterable[str], run: str | None = None, gathered: bool = False) -> DataFrame:
        """Replace the rows of ``relation`` for each edition in ``wikis`` by ``rows``.

        Returns (relation, wiki, rows) for every edition in ``wikis``, zero for
        editions without rows.
        """
        written = self.write(relation, rows, wikis, run, gathered=gathered)
        self.commit(written)
        return written.select("relation", "wiki", "rows")

    def replace_global(self, relation: str, rows: DataFrame, run: str | None = None) -> DataFrame:
        """Store a cross-edition table in full; returns (relation, rows)."""
        run = run or new_run_id()
        path = f"{self.root}/_global/{relation}/run={run}"
        rows.write.parquet(path)
        n = self.spark.read.schema(rows.schema).parquet(path).count()
        commit = (relation, None, run, n, int(time.time() * 1000), "global", False, rows.schema.json())
        self.commit(self.spark.createDataFrame([commit], COMMIT_SCHEMA))
        return self.spark.createDataFrame([(relation, n)], "relation string, rows bigint")

    def mark_done(self, wikis: Iterable[str], run: str) -> None:
        now = int(time.time() * 1000)
        rows = [(EDITION_DONE, w, run, 0, now, EDITION_DONE, False, None) for w in wikis]
        if rows:
            self.commit(self.spark.createDataFrame(rows, COMMIT_SCHEMA))

    def completed_editions(self) -> list[str]:
        """Editions whose current relations all stem from one finished load (a short list: one name per edition)."""
        done = self.current(EDITION_DONE).select("wiki", "run")
        live = self.current().where(F.col("relation").isin(EDITION_RELATIONS))
        runs = live.groupBy("wiki").agg(F.min("run").alias("run"), F.max("run").alias("last")).where("run = last")
        return [r.wiki for r in done.join(runs, ["wiki", "run"]).select("wiki").collect()]

    # reads -----------------------------------------------------------------------------------
    def _paths(self, relation: str) -> list[str]:
        live = self.live().where((F.col("relation") == relation) & (F.col("rows") > 0))
        return [f"{self.root}/{relation}/run={r.run}/wiki={r.wiki}" for r in live.select("run", "wiki").collect()]

    def read(self, relation: str) -> DataFrame:
        """Current rows of a per-edition relation, ``wiki`` first."""
        last = self.commits().where((F.col("relation") == relation) & F.col("schema").isNotNull())
        found = last.agg(F.max_by("schema", "committed_ms").alias("schema")).first().schema
        if found is None:
            raise ValueError(f"relation {relation} is not stored")
        schema, paths = StructType.fromJson(json.loads(found)), self._paths(relation)
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", f"{self.root}/{relation}").parquet(*paths).drop("run")
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema])

    def read_global(self, relation: str) -> DataFrame:
        live = self.current("global").where(F.col("relation") == relation).select("run").collect()
        if not live:
            raise ValueError(f"global table {relation} is not stored")
        return self.spark.read.parquet(f"{self.root}/_global/{relation}/run={live[0].run}")

    def has_global(self, relation: str) -> bool:
        return not self.current("global").where(F.col("relation") == relation).isEmpty()

    def file_inventory(self, relations: Iterable[str] = EDITION_RELATIONS) -> DataFrame:
        """relation, wiki, file_path, file_size for the current files of each relation, without reading them."""
        parts = []
        for relation in relations:
            paths = self._paths(relation)
            if not paths:
                continue
            files = self.spark.read.format("binaryFile").option("basePath", f"{self.root}/{relation}").load(paths)
            parts.append(files.select(F.lit(relation).alias("relation"), F.col("wiki").cast("string").alias("wiki"), F.col("path").alias("file_path"), F.col("length").alias("file_size")))
        if not parts:
            return self.spark.createDataFrame(
                [], "relation string, wiki string, file_path string, file_size bigint"
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
