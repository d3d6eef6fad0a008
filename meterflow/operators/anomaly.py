"""Stage-one theft screening by z-score of each consumer's mean daily use.

``z = (mean - mean of all means) / population std of means``; a std of 0 is
taken as 1 and consumers without a present cell get no score. The fleet
statistics are one row, joined to every consumer by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.schemas import CONSUMER_ID, LABEL

ANOMALY_THRESHOLD = 2.0
TOP_N = 10


def fleet_statistics(means: DataFrame) -> DataFrame:
    """One row: ``consumers, scored, mean_of_means, std_of_means`` over consumer means."""
    return means.agg(F.count(F.lit(1)).alias("consumers"),
                     F.count("mean_kwh").alias("scored"),
                     F.avg("mean_kwh").alias("mean_of_means"),
                     F.stddev_pop("mean_kwh").alias("std_of_means"))


def consumer_zscores(means: DataFrame) -> DataFrame:
    """Add ``z`` to ``cons_no, flag, mean_kwh`` rows; unscored consumers keep a NULL ``z``."""
    stats = F.broadcast(fleet_statistics(means).select("mean_of_means", "std_of_means"))
    spread = F.when(F.col("std_of_means") == 0, F.lit(1.0)).otherwise(F.col("std_of_means"))
    return (means.crossJoin(stats)
            .withColumn("z", (F.col("mean_kwh") - F.col("mean_of_means")) / spread)
            .drop("mean_of_means", "std_of_means"))


def anomaly_summary(scores: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """One row: counts beyond ``threshold`` deviations on either side, percent over all consumers."""
    agg = scores.agg(
        F.count(F.lit(1)).alias("consumers"),
        F.count("z").alias("scored"),
        F.avg("mean_kwh").alias("mean_of_means"),
        F.stddev_pop("mean_kwh").alias("std_of_means"),
        F.count_if(F.col("z") > threshold).alias("high"),
        F.count_if(F.col("z") < -threshold).alias("low"))
    return agg.select(
        "consumers", "scored", "mean_of_means", "std_of_means", "high", "low",
        (F.col("high") + F.col("low")).alias("anomalies"),
        F.coalesce(F.round(F.try_divide((F.col("high") + F.col("low")) * 100.0,
                                        F.col("consumers")), 2),
                   F.lit(0.0)).alias("anomaly_pct"))


def _ranked(scores: DataFrame, key, n: int, threshold: float) -> DataFrame:
    top = scores.filter(F.col("z").isNotNull()).orderBy(key.desc(), F.col(CONSUMER_ID)).limit(n)
    w = Window.orderBy(key.desc(), F.col(CONSUMER_ID))
    z4 = F.round("z", 4)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), CONSUMER_ID, LABEL,
                      F.round("mean_kwh", 4).alias("mean_kwh"), z4.alias("z"),
                      F.when(F.abs(z4) > threshold, F.lit("Anomaly Detected"))
                      .otherwise(F.lit("Normal")).alias("verdict"))


def top_suspects(scores: DataFrame, n: int = TOP_N, rank_by: str = "signed",
                 threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """The ``n`` scored consumers with the largest ``z`` (or ``abs(z)`` with ``rank_by='abs'``).

    Ties go to the smaller consumer number. The verdict tests the rounded ``z``.
    The top-k is taken before the numbering window, so the window sees at most
    ``n`` rows.
    """
    key = F.abs(F.col("z")) if rank_by == "abs" else F.col("z")
    return _ranked(scores, key, n, threshold)


def suspect_precision(top: DataFrame, n: int = TOP_N) -> DataFrame:
    """One row: ``top_n, listed, hits, precision``, dividing by ``n`` even with fewer rows."""
    return top.agg(F.count(F.lit(1)).cast("int").alias("listed"),
                   F.count_if(F.col(LABEL) == 1).cast("int").alias("hits")).select(
        F.lit(n).cast("int").alias("top_n"), "listed", "hits",
        (F.col("hits") / F.lit(float(n))).alias("precision"))
