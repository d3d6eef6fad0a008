"""Per-key running totals and previous values that survive hot keys.

A window partitioned only by meter puts every reading of a busy meter in one
task. These helpers split each key's rows into time chunks: the window runs
per (key, chunk), and a small per-chunk table, ordered per key, carries the
running total or last value across chunk boundaries. Row order is ``ts`` then
the tie-break columns, so chunks (truncations of ``ts``) follow that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_CHUNK = "hour"
# Sortable text keys of a naive timestamp, so chunking never passes through a time zone.
CHUNK_FORMATS = {"hour": "yyyy-MM-dd HH", "day": "yyyy-MM-dd", "month": "yyyy-MM"}


def _chunk(ts: str, unit: str) -> F.Column:
    return F.date_format(F.col(ts), CHUNK_FORMATS[unit])


def running_sum(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str], value: str,
                out: str, chunk: str = DEFAULT_CHUNK, opening: DataFrame | None = None,
                opening_default=None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    ``opening`` (``key, _open``), when given, is added to every total, with
    ``opening_default`` for keys it lacks; it is joined to the small per-chunk
    table, not to the rows. The rows are joined
    back with a left join, so no null filter is inferred on them and the
    planner can share their scan and shuffle with the per-chunk aggregate.
    """
    c = df.withColumn("_chunk", _chunk(ts, chunk))
    totals = c.groupBy(key, "_chunk").agg(F.sum(value).alias("_chunk_sum"))
    w_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(c.schema[value].dataType)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_chunk_sum").over(w_chunks), zero)
                                ).drop("_chunk_sum")
    if opening is not None:
        offsets = offsets.join(opening, key, "left").withColumn(
            "_before", F.col("_before") + F.coalesce(F.col("_open"), F.lit(opening_default)
                                                      .cast(c.schema[value].dataType))).drop("_open")
    w_rows = (Window.partitionBy(key, "_chunk").orderBy(ts, *tiebreak)
              .rowsBetween(Window.unboundedPreceding, 0))
    inner = F.sum(value).over(w_rows)
    return (c.join(offsets, [key, "_chunk"], "left")
            .withColumn(out, F.col("_before") + inner)
            .drop("_chunk", "_before"))


def previous_values(df: DataFrame, key: str, ts: str, tiebreak: Sequence[str],
                    values: Sequence[str], prefix: str = "previous_",
                    chunk: str = "month") -> DataFrame:
    """Add ``previous_<v>`` for each of ``values``: the key's row just before this one.

    The key's first row gets NULLs.
    """
    c = df.withColumn("_chunk", _chunk(ts, chunk))
    order = F.struct(F.col(ts), *[F.col(t) for t in tiebreak])
    packed = F.struct(*[F.col(v) for v in values])
    lasts = c.groupBy(key, "_chunk").agg(F.max_by(packed, order).alias("_last"))
    w_chunks = Window.partitionBy(key).orderBy("_chunk")
    carried = lasts.withColumn("_carry", F.lag("_last").over(w_chunks)).drop("_last")
    w_rows = Window.partitionBy(key, "_chunk").orderBy(ts, *tiebreak)
    out = c.withColumn("_prev", F.lag(packed).over(w_rows)).join(carried, [key, "_chunk"])
    first_in_chunk = F.col("_prev").isNull()
    for v in values:
        out = out.withColumn(prefix + v, F.when(first_in_chunk, F.col("_carry")[v])
                             .otherwise(F.col("_prev")[v]))
    return out.drop("_chunk", "_prev", "_carry")


def newest_first(df: DataFrame, ts: str, tiebreak: Sequence[Column], keys: Sequence[str] = (),
                 out: str = "position", chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the row's place from 1 among its keys' rows, or among all, latest ``ts`` first.

    Rows without a time come last. ``tiebreak`` makes the order total. Rows are numbered within their
    chunk of time; only the chunks' counts are added up across chunks.
    """
    c = df.withColumn("_chunk", F.coalesce(_chunk(ts, chunk), F.lit("")))
    later = Window.partitionBy(*keys).orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    counts = c.groupBy(*keys, "_chunk").agg(F.count("*").alias("_n"))
    offsets = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(F.col(ts).desc_nulls_last(), *tiebreak)
    return (c.withColumn("_place", F.row_number().over(inside)).join(offsets, [*keys, "_chunk"])
            .withColumn(out, (F.col("_before") + F.col("_place")).cast("int")).drop("_chunk", "_place", "_before"))
