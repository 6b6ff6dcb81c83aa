"""Previous row within an ordered group, split so that no group needs one task.

A plain ``lag`` window puts a whole group into one task.  Edit histories are
skewed (a few pages hold a large share of all revisions), so the lag here is
taken in two levels:

1. rows are cut into blocks of ``block`` consecutive order values per group and
   the lag is taken inside each block, spread over tasks by (group, block);
2. the last row of every block is carried to the next non-empty block of the
   same group by a second, much smaller window over one row per block.

The first row of a block takes the carried row; every other row keeps its
in-block lag.  The result is exactly ``lag`` over the whole group.  The block
summaries are computed from the input, so callers that reuse the result of
one lag as the input of another should persist that input once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Order values per block: most groups fit into one, so only long ones have rows to carry.
BLOCK = 1 << 20


def _lagged(df: DataFrame, keys: list[str], order: str, values: Sequence[str], block: int, prefix: str) -> DataFrame:
    """``previous_in_group`` with each row's block and the number of its group's blocks, placed by group and block."""
    cols = [order, *values]
    blk, carry = "__blk", "__carry"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)))
    last = d.groupBy(*keys, blk).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__last"))
    group = Window.partitionBy(*keys)
    carried = last.select(
        *keys, blk, F.lag("__last").over(group.orderBy(blk)).alias(carry), F.count(F.lit(1)).over(group).alias("__blocks")
    )
    d = d.repartition(*[F.col(k) for k in keys], F.col(blk))
    in_block = Window.partitionBy(*keys, blk).orderBy(order)
    for c in cols:
        d = d.withColumn(f"__in_{c}", F.lag(c).over(in_block))
    d = d.join(carried, [*keys, blk], "left")
    first_in_block = F.col(f"__in_{order}").isNull()
    for c in cols:
        d = d.withColumn(prefix + c, F.when(first_in_block, F.col(f"{carry}.{c}")).otherwise(F.col(f"__in_{c}")))
    return d.drop(carry, *[f"__in_{c}" for c in cols])


def previous_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    block: int = BLOCK,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and each of ``values``: the row before, by ``order``.

    ``order`` must be integral and distinct within a group.  The columns are
    NULL on the first row of a group; ``prefix + order`` is NULL only there.
    """
    return _lagged(df, list(keys), order, values, block, prefix).drop("__blk", "__blocks")


def shared_previous(df: DataFrame, keys: Sequence[str], order: str, value: str, block: int = BLOCK, prefix: str = "prev_") -> DataFrame:
    """``previous_in_group`` of ``value``, less the rows that can't share their previous value with another row of the group.

    Whether a value is shared is judged where the rows already are, so nothing is
    moved for it. Groups of more than one block keep all their rows with a previous value.
    """
    lagged = _lagged(df, list(keys), order, [value], block, prefix)
    same = Window.partitionBy(*keys, "__blk", prefix + value)
    rows = lagged.where(F.col(prefix + value).isNotNull()).withColumn("__same", F.count(F.lit(1)).over(same))
    return rows.where("__same > 1 or __blocks > 1").drop("__blk", "__blocks", "__same")


def largest_before(df: DataFrame, keys: Sequence[str], order: str, values: Mapping[str, str], block: int = BLOCK) -> DataFrame:
    """Add, for each name in ``values``, the largest non-null value of its column among the rows before, by ``order``.

    Groups are split like those of ``previous_in_group``: maxima inside blocks are
    spread over tasks, and maxima of whole blocks are carried forward by a window over
    one row per block. The input is read twice.
    """
    keys = list(keys)
    d = df.withColumn("__blk", F.floor(F.col(order) / F.lit(block)))
    blocks = d.groupBy(*keys, "__blk").agg(*[F.max(value).alias(f"__{name}") for name, value in values.items()])
    earlier = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(*keys, "__blk", *[F.max(f"__{name}").over(earlier).alias(f"__{name}") for name in values])
    inside = Window.partitionBy(*keys, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.repartition(*keys, "__blk").withColumns({f"__in_{name}": F.max(value).over(inside) for name, value in values.items()})
    d = d.join(carried, [*keys, "__blk"], "left")
    found = [F.greatest(f"__in_{name}", f"__{name}").alias(name) for name in values]
    return d.select(*df.columns, *found)
