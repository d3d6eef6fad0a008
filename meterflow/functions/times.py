"""Lengths of time between naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a DECIMAL(18,6).

    Both are wall-clock times, so the difference passes through no time zone, as
    ``timestampdiff`` would.
    """
    return (end - start).cast("interval second").cast("decimal(18,6)")
