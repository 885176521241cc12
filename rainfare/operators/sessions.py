"""Sessionization: consecutive events of a key share a session if they are at most ``gap`` apart.

Events in the same slot (a time bucket of width ``gap``) always share a session. Pre-aggregating
by slot bounds a key's row count by the number of slots, regardless of how many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slot(event_time: Column, gap: int) -> Column:
    """Return the slot index of ``event_time``. Both arguments are in seconds."""
    return F.floor(event_time / gap)


def with_session_start(spans: DataFrame, key: str, gap: int) -> DataFrame:
    """Add ``session_start``, the first second of the session that each span belongs to.

    A span runs from ``first`` to ``last`` and represents events known to share a session: those
    of one slot, or of a previously computed session. Spans may overlap or be nested.
    """
    window = Window.partitionBy(key).orderBy("first", "last")
    prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_start = F.when(
        prev_end.isNull() | (F.col("first") > prev_end + gap), F.col("first")
    )
    return spans.withColumn("session_start", new_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )
