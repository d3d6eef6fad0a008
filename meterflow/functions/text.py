"""Lenient parsing of numbers and labels that arrive as text.

Meter exports carry numbers as strings, padded with spaces and mixed with junk
such as ``n/a``, ``ERR``, ``--``, ``NaN`` or comma decimals. A value counts as a
number only when its trimmed text is a plain decimal literal, optionally with an
exponent; Spark's own cast is more lenient (it accepts ``1.5d`` or ``Infinity``),
so the pattern gates the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a point and digits), then an
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number, false otherwise (null stays null)."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """The text as a DOUBLE when it is a decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def load_value(c: Column | str) -> Column:
    """A load in kW as an exact DECIMAL(34,18) for sums: the parsed text, 0 when unusable.

    Junk, comma decimals and nulls all count as 0, as the live views do. A number too large
    for the type is NULL, so sums skip it. Round once, at the end: rounding a rounded load
    can end on the wrong side of a half.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(34,18)")).otherwise(F.lit(0).cast("decimal(34,18)"))


def load_number(c: Column | str) -> Column:
    """A load in kW as a DOUBLE with all its digits, 0 when unusable."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def load_kw(c: Column | str) -> Column:
    """The load rounded half-up to 3 places, DECIMAL(12,3); NULL when it is too large for that."""
    return F.round(load_value(c), 3).try_cast("decimal(12,3)")


def theft_label(c: Column | str) -> Column:
    """0/1 theft label from a raw flag text.

    ``Theft`` (exact case after trimming) is 1; a number is 1 when its half-to-even
    rounding is 1, so ``1.0`` and `` 1`` give 1 and ``0.5`` gives 0; anything else,
    null included, is 0.
    """
    t = F.trim(_col(c))
    num = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return (F.when(t == F.lit("Theft"), F.lit(1))
            .when(F.bround(num, 0) == F.lit(1.0), F.lit(1))
            .otherwise(F.lit(0))
            .cast("int"))


def trimmed_meter_id(c: Column | str = "meter_id") -> Column:
    """Meter id with surrounding spaces removed, case kept."""
    return F.trim(_col(c))


def zone_prefix(c: Column | str = "meter_id") -> Column:
    """Zone prefix of a meter id: the text before its second ``-`` (``MTR-NRV``)."""
    return F.substring_index(F.trim(_col(c)), "-", 2)
