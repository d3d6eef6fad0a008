"""What had happened by a given time: the last event before it, or sums up to it.

Marks (a fault report, a register read) and events (readings) of one key are put in one
order of time. A busy key's rows are split into chunks of time, so that no task gets all
of them: each chunk is folded on its own, and one row per chunk carries on what came before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.sequential import CHUNK_FORMATS, DEFAULT_CHUNK

Fold = tuple[Callable[[Column], Column], Callable[[Column, Column], Column], Column]


def latest(*columns: Column | str) -> Fold:
    """The event with the greatest ``columns``, which start with its time."""
    return F.max, lambda before, inside: F.coalesce(inside, before), F.struct(*columns)


def total(value: Column) -> Fold:
    """The sum of ``value``; NULL without events."""
    return F.sum, lambda before, inside: F.coalesce(before + inside, before, inside), value


def until(marks: DataFrame, events: DataFrame, key: str, ts: str, chunk: str = DEFAULT_CHUNK, **folds: Fold) -> DataFrame:
    """``marks`` with a column per fold over the key's events at or before the mark's time.

    Marks without a time or a key keep their row, with NULLs; such events count nowhere.
    """
    def placed(df: DataFrame, is_mark: bool, *columns: Column) -> DataFrame:
        return df.select(F.col(key).alias("_key"), F.col(ts).alias("_at"), F.lit(is_mark).alias("_is_mark"),
                         F.date_format(ts, CHUNK_FORMATS[chunk]).alias("_chunk"), *columns)

    values = [column.alias(name) for name, (_, _, column) in folds.items()]
    both = (placed(events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()), False, *values)
            .unionByName(placed(marks, True, F.struct("*").alias("_row")), allowMissingColumns=True))
    # Rows of one time are folded together, so an event at the very time of a mark counts.
    inside = Window.partitionBy("_key", "_chunk").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.groupBy("_key", "_chunk").agg(*[fold(name).alias(name) for name, (fold, _, _) in folds.items()])
    before = chunks.select("_key", "_chunk", *[fold(name).over(earlier).alias(f"_{name}") for name, (fold, _, _) in folds.items()])
    found = (both.select("_key", "_chunk", "_is_mark", "_row",
                         *[fold(name).over(inside).alias(name) for name, (fold, _, _) in folds.items()])
             .filter("_is_mark").join(before, ["_key", "_chunk"], "left"))
    return found.select("_row.*", *[join(F.col(f"_{name}"), F.col(name)).alias(name) for name, (_, join, _) in folds.items()])
