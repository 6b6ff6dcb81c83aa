"""Session helpers: a tuned local session for tests and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Configuration that every editscape job relies on: UTC wall-clock times, AQE
#: for runtime re-planning of joins and skewed partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

#: Rows for one task to sort or group: few enough to stay in memory.
TASK_ROWS = 1 << 18


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "editscape") -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is;
    the local fallback exists for tests and single-machine runs.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="editscape-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return checkpoint_dir(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return jsc.sc().getCheckpointDir().get()
    return None


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    a local folder is created only when the setting is unset.
    """
    base = ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), *parts])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so neither
    a lost executor nor a second use of the result repeats the work before it.
    """
    path = scratch_path(df.sparkSession, "steps", f"{name}-{new_run_id()}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(rows: DataFrame) -> int:
    """Number of tasks to deal ``rows`` over: one a core, and more for large tables, so that no task has to hold more rows as they grow.

    Counting the rows of Parquet files reads their footers only.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1)


def by_edition(rows: DataFrame) -> DataFrame:
    """Bring the rows of an edition together ahead of a write partitioned by ``wiki``.

    Small editions share a task and have one file each; a large one is split over
    several tasks by its size. Rows are derived once, as no ranges have to be sampled.
    """
    return rows.hint("rebalance", F.col("wiki"))


def new_run_id() -> str:
    """A unique id for one run of a job, used to version written folders."""
    import time
    import uuid

    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}-{os.getpid()}"
