"""Profiling of the consumption export: size, class balance, gaps, statistics, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import theft_label
from meterflow.operators.ranking import exact_quantiles
from meterflow.operators.readings import day_values, unpivot_readings
from meterflow.schemas import CONSUMER_ID, LABEL
from meterflow.sources.consumption import day_columns

IMBALANCE_PCT = 20.0
MASK_CONSUMERS = 100


def class_distribution(labels: DataFrame, imbalance_pct: float = IMBALANCE_PCT) -> DataFrame:
    """Exactly two rows, flag 0 and 1: consumers, percent, and the shared imbalance flag.

    ``labels`` has a 0/1 ``flag`` per consumer. One global aggregation, then the
    two classes are unfolded from its single row.
    """
    agg = labels.agg(F.count(F.lit(1)).alias("_all"),
                     F.count_if(F.col(LABEL) == 1).alias("_theft"))
    pct = lambda n: F.coalesce(F.round(F.try_divide(n * 100.0, F.col("_all")), 2), F.lit(0.0))
    theft_pct = F.coalesce(F.try_divide(F.col("_theft") * 100.0, F.col("_all")), F.lit(0.0))
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit(0).alias(LABEL), (F.col("_all") - F.col("_theft")).alias("consumers"),
                 pct(F.col("_all") - F.col("_theft")).alias("percent")),
        F.struct(F.lit(1).alias(LABEL), F.col("_theft").alias("consumers"),
                 pct(F.col("_theft")).alias("percent")))).alias("r"),
        (theft_pct < imbalance_pct).alias("imbalanced"))
    return rows.select(F.col("r.flag").cast("int").alias(LABEL),
                       F.col("r.consumers").cast("bigint").alias("consumers"),
                       F.col("r.percent").alias("percent"), "imbalanced")


def load_profile(readings: DataFrame) -> DataFrame:
    """Per day: consumers with a present cell and their mean kWh (NULL when none)."""
    return readings.groupBy("day_idx", "day").agg(F.count("kwh").alias("present"),
                                                 F.avg("kwh").alias("mean_kwh"))


def load_profile_by_class(readings: DataFrame) -> DataFrame:
    """Per day: mean kWh of present cells for normal and for theft consumers."""
    return readings.groupBy("day_idx", "day").agg(
        F.avg(F.when(F.col(LABEL) == 0, F.col("kwh"))).alias("mean_normal"),
        F.avg(F.when(F.col(LABEL) == 1, F.col("kwh"))).alias("mean_theft"))


def gap_counts(consumers: DataFrame) -> DataFrame:
    """``cons_no, flag, gaps`` per consumer, counted on the wide row (no shuffle)."""
    days = day_columns(consumers)
    return consumers.select(CONSUMER_ID, theft_label(LABEL).alias(LABEL),
                            F.size(F.filter(day_values(days), lambda x: x.isNull())).alias("gaps"))


def missing_mask(consumers: DataFrame, n: int = MASK_CONSUMERS) -> DataFrame:
    """0/1 gap mask of the first ``n`` consumers by number, with percent missing over all.

    The ``n`` keys come from a distributed top-k and are broadcast (at most ``n``
    rows); the percentage is a one-row aggregate over every consumer.
    """
    days = day_columns(consumers)
    first = consumers.select(CONSUMER_ID).orderBy(CONSUMER_ID).limit(n)
    picked = consumers.join(F.broadcast(first), CONSUMER_ID, "left_semi")
    cells = unpivot_readings(picked)
    every = gap_counts(consumers).agg(F.count(F.lit(1)).alias("_consumers"),
                                      F.sum("gaps").alias("_gaps"))
    pct = every.select(F.coalesce(F.round(F.try_divide(
        F.col("_gaps") * 100.0, F.col("_consumers") * F.lit(len(days))), 2),
        F.lit(0.0)).alias("missing_pct"))
    return cells.crossJoin(F.broadcast(pct)).select(
        CONSUMER_ID, "day_idx", F.col("kwh").isNull().cast("int").alias("missing"), "missing_pct")


def cell_statistics(readings: DataFrame) -> DataFrame:
    """One row over all present cells: count, mean, exact median, population std, min, max."""
    basic = readings.agg(F.count("kwh").alias("cells"), F.avg("kwh").alias("mean"),
                         F.stddev_pop("kwh").alias("std"), F.min("kwh").alias("min"),
                         F.max("kwh").alias("max"))
    median = exact_quantiles(readings, "kwh", {"median": 0.5}, midpoint=["median"])
    return basic.crossJoin(median)


def approx_cell_statistics(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, population std and extremes, with sketch-based quartiles.

    ``percentile_approx`` keeps a mergeable sketch per task; with the default
    accuracy the rank error is at most 1/10000 of the cell count, and every
    returned quartile is an actual cell value.
    """
    q = F.percentile_approx("kwh", [0.25, 0.5, 0.75], accuracy)
    agg = readings.agg(F.count("kwh").alias("cells"), F.avg("kwh").alias("mean"),
                       F.stddev_pop("kwh").alias("std"), F.min("kwh").alias("min"),
                       F.max("kwh").alias("max"), q.alias("_q"))
    return agg.select("cells", "mean", "std", "min", "max",
                      F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q75"))


def dataset_profile(consumers: DataFrame, imbalance_pct: float = IMBALANCE_PCT) -> DataFrame:
    """One report row: size, class balance, gaps, overall cell statistics and class means."""
    days = day_columns(consumers)
    readings = unpivot_readings(consumers)
    counts = gap_counts(consumers).withColumnRenamed("gaps", "_gaps").agg(
        F.count(F.lit(1)).alias("consumers"),
        F.count_if(F.col(LABEL) == 0).alias("normal"),
        F.count_if(F.col(LABEL) == 1).alias("theft"),
        F.coalesce(F.sum("_gaps"), F.lit(0)).alias("missing_cells"),
        F.count_if(F.col("_gaps") > 0).alias("series_with_gaps"))
    cells = cell_statistics(readings)
    by_class = readings.agg(F.avg(F.when(F.col(LABEL) == 0, F.col("kwh"))).alias("mean_normal"),
                            F.avg(F.when(F.col(LABEL) == 1, F.col("kwh"))).alias("mean_theft"))
    pct = lambda num, den: F.coalesce(F.round(F.try_divide(num * 100.0, den), 2), F.lit(0.0))
    total = F.col("consumers") * F.lit(len(days))
    return counts.crossJoin(cells).crossJoin(by_class).select(
        F.col("consumers").cast("bigint").alias("consumers"),
        F.lit(len(days)).cast("int").alias("days"),
        F.lit(days[0] if days else None).cast("string").alias("first_day"),
        F.lit(days[-1] if days else None).cast("string").alias("last_day"),
        F.col("normal").cast("bigint").alias("normal"),
        F.col("theft").cast("bigint").alias("theft"),
        pct(F.col("theft"), F.col("consumers")).alias("theft_pct"),
        (F.coalesce(F.try_divide(F.col("theft") * 100.0, F.col("consumers")), F.lit(0.0))
         < imbalance_pct).alias("imbalanced"),
        total.cast("bigint").alias("total_cells"),
        F.col("missing_cells").cast("bigint").alias("missing_cells"),
        pct(F.col("missing_cells"), total).alias("missing_pct"),
        F.col("series_with_gaps").cast("bigint").alias("series_with_gaps"),
        "mean", "median", "std", "min", "max", "mean_normal", "mean_theft")


def consumer_labels(consumers: DataFrame) -> DataFrame:
    """``cons_no, flag`` with the 0/1 label."""
    return consumers.select(CONSUMER_ID, theft_label(LABEL).alias(LABEL))
