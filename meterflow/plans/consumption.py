"""Queries over the daily-consumption export: cleaning, profiling, features, screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import anomaly, features, onset, profiling, readings, shapes
from meterflow.schemas import CONSUMER_ID, LABEL
from meterflow.session import table_path
from meterflow.sources.consumption import day_columns, distinct_consumers, distinct_labels, read_consumption


def load_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct export rows, consumer numbers with conflicting rows dropped."""
    return distinct_consumers(read_consumption(spark, table_path(data_dir, "daily_consumption")))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and raw label of the same consumers, without shuffling their days."""
    return distinct_labels(read_consumption(spark, table_path(data_dir, "daily_consumption")))


def unpivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per consumer and day: ``cons_no, flag, day_idx, day, kwh``."""
    return readings.unpivot_readings(load_consumers(spark, data_dir))


def numeric_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as numbers only, one row per consumer and day, every gap filled with zero."""
    return unpivot_readings(spark, data_dir).fillna(0.0, ["kwh"])


def junk_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that hold text but no number, the cells cleaning turns into gaps."""
    return readings.junk_cells(load_consumers(spark, data_dir))


def normalize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw label text maps to the 0/1 theft label, with consumer counts."""
    return readings.label_mapping(load_labels(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered feature vector per consumer, gaps as zero, beside its label."""
    return readings.assemble_features(load_consumers(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers per class with percentages and the imbalance flag."""
    return profiling.class_distribution(profiling.consumer_labels(load_labels(spark, data_dir)))


def _every_day(spark: SparkSession, data_dir: str, profile: DataFrame) -> DataFrame:
    """``profile`` with a row for every day column, also when there are no consumers."""
    days = readings.day_names(day_columns(read_consumption(spark, table_path(data_dir, "daily_consumption"))))
    names = spark.range(1).select(F.posexplode(days).alias("day_idx", "day"))
    return names.join(profile.drop("day"), "day_idx", "left")


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily consumption across consumers per day, gaps skipped."""
    return _every_day(spark, data_dir, profiling.load_profile(unpivot_readings(spark, data_dir))).fillna(0, ["present"])


def load_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily consumption per day for normal and theft consumers side by side."""
    return _every_day(spark, data_dir, profiling.load_profile_by_class(unpivot_readings(spark, data_dir)))


def missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap mask of the first 100 consumers by number, with percent missing over all."""
    return profiling.missing_mask(load_consumers(spark, data_dir))


def consumption_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, std and extremes of all present cells, approximate quartiles."""
    return profiling.approx_cell_statistics(unpivot_readings(spark, data_dir))


def consumer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven consumption features per consumer."""
    return features.consumer_features(load_consumers(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each feature."""
    return features.feature_summary(consumer_features(spark, data_dir))


def feature_means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each feature for normal and for theft consumers."""
    return features.feature_means_by_class(consumer_features(spark, data_dir))


def consumer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score of every consumer's mean daily use against all consumers."""
    means = readings.consumer_means(load_consumers(spark, data_dir))
    return anomaly.consumer_zscores(means).select(CONSUMER_ID, LABEL, "mean_kwh", "z")


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers, fleet mean and spread of means, and counts beyond two deviations."""
    return anomaly.anomaly_summary(consumer_zscores(spark, data_dir))


def top_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten consumers with the largest signed z-score."""
    return anomaly.top_suspects(consumer_zscores(spark, data_dir))


def top_suspects_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten consumers farthest from the fleet in either direction."""
    return anomaly.top_suspects(consumer_zscores(spark, data_dir), rank_by="abs")


def suspect_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of theft-labelled consumers among the ten highest z-scores."""
    return anomaly.suspect_precision(top_suspects(spark, data_dir))


def theft_onset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day from which each consumer's use fell against the fleet, and the energy missing since."""
    return onset.theft_onsets(load_consumers(spark, data_dir))


def load_shape_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers grouped by the shape of their year, with each group's share of theft."""
    return shapes.shape_groups(load_consumers(spark, data_dir))
