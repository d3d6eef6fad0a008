"""Cleaning of the wide consumption export: cells, labels, long form and vectors.

A consumer row holds one text cell per day. A cell is present when its trimmed
text is a decimal number; anything else is a gap. Per-consumer work (vectors,
statistics) runs on the wide row with array functions, so it needs no shuffle;
per-day work uses the long form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import NUMBER_PATTERN, parse_number, theft_label
from meterflow.schemas import CONSUMER_ID, LABEL, VARIANT
from meterflow.sources.consumption import column_array, day_columns, quote, text_array


def day_names(days: list[str]) -> Column:
    """Literal array of day column names, indexed by ``day_idx``."""
    return text_array(days)


def day_values(days: list[str]) -> Column:
    """Array of the parsed day cells in column order (NULL for a gap)."""
    return F.transform(column_array(days), lambda x: parse_number(x))


def with_label(consumers: DataFrame) -> DataFrame:
    """Replace the raw label text by the 0/1 theft label."""
    return consumers.withColumn(LABEL, theft_label(LABEL))


def unpivot_readings(consumers: DataFrame) -> DataFrame:
    """One row per consumer and day, gaps kept as NULL kWh.

    Output: ``cons_no, flag, day_idx, day, kwh`` (plus ``theft_type`` when the
    input carries it). ``day_idx`` is the day column's position.
    """
    days = day_columns(consumers)
    keep = [c for c in (CONSUMER_ID, VARIANT) if c in consumers.columns]
    exploded = consumers.select(*keep, theft_label(LABEL).alias(LABEL),
                                F.posexplode(column_array(days))
                                .alias("day_idx", "_raw"))
    return exploded.select(*keep, LABEL, F.col("day_idx").cast("int").alias("day_idx"),
                           F.element_at(day_names(days), F.col("day_idx") + 1).alias("day"),
                           parse_number("_raw").alias("kwh"))


def junk_cells(consumers: DataFrame) -> DataFrame:
    """Cells that hold text but no number: ``cons_no, day_idx, day, raw`` (raw untrimmed)."""
    days = day_columns(consumers)
    exploded = consumers.select(CONSUMER_ID, F.posexplode(column_array(days))
                                .alias("day_idx", "raw"))
    return (exploded.filter(F.col("raw").isNotNull() & ~F.trim("raw").rlike(NUMBER_PATTERN))
            .select(CONSUMER_ID, F.col("day_idx").cast("int").alias("day_idx"),
                    F.element_at(day_names(days), F.col("day_idx") + 1).alias("day"), "raw"))


def label_mapping(consumers: DataFrame) -> DataFrame:
    """Each distinct raw label text (NULL included) with its 0/1 label and consumer count."""
    return (consumers.groupBy(F.col(LABEL).alias("raw_flag"))
            .agg(F.count(F.lit(1)).alias("consumers"))
            .select("raw_flag", theft_label("raw_flag").alias(LABEL), "consumers"))


def assemble_features(consumers: DataFrame) -> DataFrame:
    """One ordered vector per consumer, gaps as 0.0: ``cons_no, flag, features``.

    The consumer id is carried beside the vector, never inside it.
    """
    days = day_columns(consumers)
    vec = F.transform(day_values(days), lambda x: F.coalesce(x, F.lit(0.0)))
    return consumers.select(CONSUMER_ID, theft_label(LABEL).alias(LABEL), vec.alias("features"))


def zero_filled(consumers: DataFrame) -> DataFrame:
    """The export with every day cell as a DOUBLE, gaps and junk filled with 0.

    Keeps the id, the 0/1 label and the day columns in order; the numeric view
    that balancing and model training start from.
    """
    days = day_columns(consumers)
    pattern = NUMBER_PATTERN.replace("\\", "\\\\")
    cells = [f"coalesce(CASE WHEN trim({quote(d)}) RLIKE '{pattern}' "
             f"THEN try_cast(trim({quote(d)}) AS DOUBLE) END, 0D) AS {quote(d)}" for d in days]
    return consumers.select(CONSUMER_ID, theft_label(LABEL).alias(LABEL), *[F.expr(c) for c in cells])


def consumer_statistics(consumers: DataFrame) -> DataFrame:
    """Seven statistics per consumer over its present cells.

    ``mean_kwh, peak_kwh, min_kwh, std_kwh`` (population), ``range_kwh``,
    ``zero_days`` and ``missing_days``. A gap is never a zero; a consumer with
    no present cell gets NULL statistics, 0 zero days and every day missing.
    Computed on the wide row, in day order, with no shuffle.
    """
    days = day_columns(consumers)
    keep = [c for c in (CONSUMER_ID, VARIANT) if c in consumers.columns]
    base = consumers.select(*keep, theft_label(LABEL).alias(LABEL),
                            F.filter(day_values(days), lambda x: x.isNotNull()).alias("_v"))
    n = F.size("_v")
    total = F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + x)
    with_mean = base.withColumn("_n", n).withColumn(
        "mean_kwh", F.when(F.col("_n") > 0, total / F.col("_n")))
    sq = F.aggregate("_v", F.lit(0.0),
                     lambda acc, x: acc + (x - F.col("mean_kwh")) * (x - F.col("mean_kwh")))
    return with_mean.select(
        *keep, LABEL, "mean_kwh",
        F.array_max("_v").alias("peak_kwh"),
        F.array_min("_v").alias("min_kwh"),
        F.when(F.col("_n") > 0, F.sqrt(sq / F.col("_n"))).alias("std_kwh"),
        (F.array_max("_v") - F.array_min("_v")).alias("range_kwh"),
        F.size(F.filter("_v", lambda x: x == F.lit(0.0))).cast("int").alias("zero_days"),
        (F.lit(len(days)) - F.col("_n")).cast("int").alias("missing_days"),
    )


def consumer_means(consumers: DataFrame) -> DataFrame:
    """``cons_no, flag, mean_kwh``: mean of present cells, NULL when there are none."""
    days = day_columns(consumers)
    base = consumers.select(CONSUMER_ID, theft_label(LABEL).alias(LABEL),
                            F.filter(day_values(days), lambda x: x.isNotNull()).alias("_v"))
    total = F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + x)
    return base.select(CONSUMER_ID, LABEL,
                       F.when(F.size("_v") > 0, total / F.size("_v")).alias("mean_kwh"))
