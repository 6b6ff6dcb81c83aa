"""Helpers shared by the text operators: durable tables, ordered buckets, sorted groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editscape.session import new_run_id, scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a dataset folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so neither
    a lost executor nor a second use of the result repeats the work before it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "text", f"{name}-{new_run_id()}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """Hash of several columns' values, for rows whose ids may be null or shared. Nulls count as values."""
    return F.xxhash64(*[F.isnull(name) for name in columns], *columns)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_splits(df: DataFrame, key: str, buckets: int) -> np.ndarray:
    """Ascending values of ``key`` that open each of about ``buckets`` equal ranges.

    Every value returned occurs in the column. The list is as short as the
    number of buckets, whatever the size of the table. Nulls are left out.
    """
    steps = [i / buckets for i in range(buckets)]
    found = df.agg(F.percentile_approx(F.col(key).cast("long"), steps, 20 * buckets)).first()[0]
    return np.unique(np.array(found or [], dtype=np.int64))


def bucket_of(splits: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Range number of each key; null keys come first, in range 0."""
    values = keys.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
    return np.maximum(np.searchsorted(splits, values, side="right") - 1, 0).astype(np.int32)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive rows with equal ``keys`` from batches that arrive sorted by them."""
    held: list[pa.RecordBatch] = []
    current: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= column[1:] != column[:-1]
        starts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for begin, end in zip(starts[:-1], starts[1:], strict=True):
            if begin == end:
                continue
            group = tuple(batch.column(key)[begin].as_py() for key in keys)
            if held and group != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = group
            held.append(batch.slice(begin, end - begin))
    if held:
        yield current, pa.Table.from_batches(held)
