"""Per-consumer consumption features and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.ranking import exact_quantiles
from meterflow.operators.readings import consumer_statistics
from meterflow.schemas import CONSUMER_ID, LABEL
from meterflow.session import materialize

FEATURES = ("mean_kwh", "peak_kwh", "min_kwh", "std_kwh", "range_kwh", "zero_days",
            "missing_days")


def consumer_features(consumers: DataFrame) -> DataFrame:
    """Seven features per consumer: ``cons_no, flag`` and :data:`FEATURES`."""
    return consumer_statistics(consumers).select(CONSUMER_ID, LABEL, *FEATURES)


def _feature_values(features: DataFrame) -> DataFrame:
    return features.select(CONSUMER_ID, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in FEATURES])).alias("_f")).select(CONSUMER_ID, "_f.feature", "_f.value")


def feature_summary(features: DataFrame) -> DataFrame:
    """One row per feature: count, mean, sample std, min, interpolated quartiles, max.

    NULL values are skipped; all statistics but the count are rounded to 2
    places. Quartiles are exact (see :mod:`meterflow.operators.ranking`).
    """
    # The narrow per-feature table is written once and read by both branches.
    long = materialize(_feature_values(features), "feature_summary/values")
    basic = long.groupBy("feature").agg(
        F.count("value").alias("count"), exact_mean(F.col("value")).alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quarts = exact_quantiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75},
                             group=["feature"], places=2)
    names = features.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"))
    r = lambda c: F.round(F.col(c), 2).cast("double").alias(c)
    return (names.join(basic, "feature", "left").join(quarts, "feature", "left")
            .select("feature", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    r("mean"), r("std"), r("min"), r("q25"), r("q50"), r("q75"), r("max")))


def exact_mean(c: F.Column, places: int = 12) -> F.Column:
    """Mean to ``places`` decimals from an exact sum, so that sum order cannot move a tie.

    Values too large for an exact sum make it a plain one.
    """
    exact = c.try_cast("decimal(30,12)")
    return (F.when(F.count(exact) == F.count(c), F.round(F.avg(exact), places).cast("double"))
            .otherwise(F.round(F.avg(c), places)))


def feature_means_by_class(features: DataFrame) -> DataFrame:
    """Mean of each feature per label present, NULLs skipped, rounded half-up to 2 places."""
    return features.groupBy(LABEL).agg(*[
        exact_mean(F.col(f), 2).alias(f) for f in FEATURES])
