"""Display formats for naive (TIMESTAMP_NTZ) times on meter and ticket views.

The texts are assembled from the timestamp's fields rather than with
``date_format``, which converts through the session time zone and would shift
times that fall in a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clock(ts: Column) -> Column:
    """``h:mm AM``: 12-hour clock without padding on the hour."""
    h = F.hour(ts)
    h12 = ((h + 11) % 12) + 1
    return F.concat(h12.cast("string"), F.lit(":"), F.lpad(F.minute(ts).cast("string"), 2, "0"),
                    F.lit(" "), F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM")))


def short_time_text(c: Column | str) -> Column:
    """``5 Jan, 3:07 PM``: unpadded day, short month, 12-hour clock."""
    ts = _col(c)
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(ts))
    return F.concat(F.dayofmonth(ts).cast("string"), F.lit(" "), month, F.lit(", "), _clock(ts))


def card_time_text(c: Column | str) -> Column:
    """``5/1/2026 | 3:07 PM``: unpadded day/month/year, a bar, then 12-hour clock."""
    ts = _col(c)
    return F.concat(F.dayofmonth(ts).cast("string"), F.lit("/"), F.month(ts).cast("string"),
                    F.lit("/"), F.year(ts).cast("string"), F.lit(" | "), _clock(ts))
