"""Revision timestamps: dump text ``YYYY-MM-DDTHH:MM:SSZ`` to UTC wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The only accepted form of a dump timestamp.
DUMP_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def revision_time(text: Column | str) -> Column:
    """Parse dump timestamp text into ``timestamp_ntz`` holding the UTC wall-clock time.

    The value is read without any time-zone shift, independent of the session
    zone.  Text that is not in the dump form, or names no real instant
    (``2011-02-30``), gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    wall_clock = F.translate(c, "TZ", " ")
    return F.when(c.rlike(DUMP_TIMESTAMP_PATTERN), wall_clock.try_cast("timestamp_ntz"))


def revision_year(ts: Column | str) -> Column:
    """Calendar year of a ``timestamp_ntz`` value, as int."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c).cast("int")
