"""Rounding rules that differ from Spark's defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column) -> Column:
    """Round to a whole number, halves away from zero, as a BIGINT.

    Pass an exact DECIMAL to avoid binary ties; Spark's ``round`` on decimals is
    half-up in magnitude, which is half away from zero.
    """
    return F.round(c, 0).cast("bigint")
