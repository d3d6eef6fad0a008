"""End-to-end jobs over the consumption export that write their side outputs.

Each job reads the export with a declared all-text schema, separates the
consumer numbers whose rows conflict, and writes the cleaned consumer table
once to its run folder; every later output is a cheap scan of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import anomaly, features, profiling, readings
from meterflow.schemas import CONSUMER_ID
from meterflow.session import run_dir, table_path
from meterflow.sources.consumption import conflict_flagged, read_consumption, write_wide_csv


def materialize_consumers(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the de-duplicated export once; return (clean consumers, quarantined numbers)."""
    raw = read_consumption(spark, table_path(data_dir, "daily_consumption"))
    conflict_flagged(raw).write.mode("errorifexists").parquet(f"{out}/consumers")
    flagged = spark.read.parquet(f"{out}/consumers")
    clean = flagged.filter(~F.col("conflict")).drop("conflict")
    quarantined = flagged.filter(F.col("conflict")).select(CONSUMER_ID)
    return clean, quarantined


def anomaly_screening_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          n: int = anomaly.TOP_N,
                          threshold: float = anomaly.ANOMALY_THRESHOLD) -> DataFrame:
    """Stage-one screening: clean, score every consumer, list the ``n`` most suspicious.

    Writes ``quarantine`` (consumer numbers with conflicting rows),
    ``summary`` (scored consumers, fleet mean and spread, counts and percent
    beyond the threshold) and ``precision`` (theft-labelled share of the top
    list, over ``n``), and returns the top list.
    """
    out = out_dir or run_dir(spark, "anomaly_screening")
    clean, quarantined = materialize_consumers(spark, data_dir, out)
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    scores = anomaly.consumer_zscores(readings.consumer_means(clean))
    scores.write.mode("errorifexists").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    anomaly.anomaly_summary(scores, threshold).write.mode("errorifexists").parquet(f"{out}/summary")
    top = anomaly.top_suspects(scores, n, threshold=threshold)
    top.write.mode("errorifexists").parquet(f"{out}/top")
    top = spark.read.parquet(f"{out}/top")
    anomaly.suspect_precision(top, n).write.mode("errorifexists").parquet(f"{out}/precision")
    return top


def consumption_profiling_job(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """One report row on the export; writes the load profiles and the gap mask."""
    out = out_dir or run_dir(spark, "consumption_profiling")
    clean, _ = materialize_consumers(spark, data_dir, out)
    long = readings.unpivot_readings(clean)
    profiling.load_profile(long).write.mode("errorifexists").parquet(f"{out}/load_profile")
    (profiling.load_profile_by_class(long).write.mode("errorifexists")
     .parquet(f"{out}/load_profile_by_class"))
    profiling.missing_mask(clean).write.mode("errorifexists").parquet(f"{out}/missing_mask")
    return profiling.dataset_profile(clean)


def feature_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seven features per consumer, written as a headed CSV with the label.

    Also writes the per-feature summary and the per-class feature means, and
    returns the feature table.
    """
    out = out_dir or run_dir(spark, "feature_table")
    clean, _ = materialize_consumers(spark, data_dir, out)
    feats = features.consumer_features(clean)
    feats.write.mode("errorifexists").parquet(f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    write_wide_csv(feats, f"{out}/features_csv")
    features.feature_summary(feats).write.mode("errorifexists").parquet(f"{out}/feature_summary")
    (features.feature_means_by_class(feats).write.mode("errorifexists")
     .parquet(f"{out}/feature_means_by_class"))
    return feats
