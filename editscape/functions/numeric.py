"""Ratios and human-readable storage sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Units of ``size_pretty`` after bytes, each 1,024 times the one before.
SIZE_UNITS = ["kB", "MB", "GB", "TB"]
#: A value moves up to the next unit once it reaches this many of the current one.
SIZE_STEP_LIMIT = 10240


def share(count: Column | str, total: Column | str) -> Column:
    """count / total as double; NULL when either is NULL or total is 0."""
    c = F.col(count) if isinstance(count, str) else count
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(c.cast("double"), t.cast("double"))


def size_pretty(num_bytes: Column | str) -> Column:
    """Readable size: ``N bytes`` below 10,240 bytes, else kB, MB, GB or TB.

    The value is divided by 1,024 per unit and moves up a unit whenever it
    reaches 10,240 of the current unit; the shown number is rounded to a whole
    number, half away from zero.
    """
    b = (F.col(num_bytes) if isinstance(num_bytes, str) else num_bytes).cast("double")
    expr = F.when(b.isNull(), F.lit(None).cast("string")).when(
        b < SIZE_STEP_LIMIT, F.concat(b.cast("bigint").cast("string"), F.lit(" bytes"))
    )
    for power, unit in enumerate(SIZE_UNITS, start=1):
        scaled = b / F.lit(float(1024**power))
        text = F.concat(F.round(scaled, 0).cast("bigint").cast("string"), F.lit(" " + unit))
        last = power == len(SIZE_UNITS)
        expr = expr.otherwise(text) if last else expr.when(scaled < SIZE_STEP_LIMIT, text)
    return expr
