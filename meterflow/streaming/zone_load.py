"""The hourly load curve of every zone, kept current over the telemetry stream.

Running sums are kept in buckets, one per day. A batch reads and writes only the buckets of
the days that its readings fall on, so its cost doesn't grow with the history. It adds to what
earlier batches left and writes the result as version ``v=<batch id>`` of the bucket; a batch
that is tried again starts from the same earlier version and replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import load_number, load_value, trimmed_meter_id, zone_prefix
from meterflow.schemas import METER_READINGS
from meterflow.session import run_dir, table_path
from meterflow.sources.tables import read_table
from meterflow.streaming.common import new_readings, read_present, read_stream, run_available


def hourly_sums(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """``prefix, day, hour`` with sums that add up over disjoint sets of distinct readings.

    Loads too large for exact sums are added up as DOUBLE, in ``huge``.
    """
    load, exact = load_number("current_load"), load_value("current_load")
    at = F.col("ts")
    hour = F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
    placed = readings.filter(at.isNotNull()).select(
        zone_prefix().alias("prefix"), F.date_format(at, "yyyy-MM-dd").alias("day"), hour.alias("hour"), exact.alias("load"),
        F.when(exact.isNull(), load).otherwise(0.0).alias("huge"),
        F.struct(load.alias("load"), (-F.col("reading_id")).alias("order"), trimmed_meter_id().alias("meter_id")).alias("peak"))
    # Sums first, so that few rows are joined with the zones.
    sums = placed.groupBy("prefix", "day", "hour").agg(
        F.count("*").alias("readings"), F.sum("load").cast("decimal(38,18)").alias("load"), F.sum("huge").alias("huge"),
        F.max("peak").alias("peak"))
    return sums.join(zones.select("prefix"), "prefix", "left_semi")


def add_sums(sums: DataFrame) -> DataFrame:
    """One row per zone and hour from rows over disjoint readings."""
    return sums.groupBy("prefix", "day", "hour").agg(
        F.sum("readings").alias("readings"), F.sum("load").cast("decimal(38,18)").alias("load"), F.sum("huge").alias("huge"),
        F.max("peak").alias("peak"))


def latest_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of each day's latest version."""
    newest = buckets.groupBy("day").agg(F.max("v").alias("v"))
    return buckets.join(newest, ["day", "v"], "left_semi")


def zone_load_batch(batch: DataFrame, batch_id: int, out: str, zones: DataFrame) -> None:
    spark = batch.sparkSession
    fresh = new_readings(batch, batch_id, f"{out}/seen")
    new = hourly_sums(fresh, zones).persist()
    sums = new
    days = sorted(r.day for r in new.select("day").distinct().collect())
    before = read_present(spark, f"{out}/buckets/day={{{','.join(days)}}}", basePath=f"{out}/buckets") if days else None
    if before is not None:
        before = before.filter(F.col("v") < batch_id).withColumn("day", F.date_format("day", "yyyy-MM-dd"))
        sums = add_sums(sums.unionByName(latest_buckets(before).drop("v")))
    if days:
        (sums.repartition("day").withColumn("v", F.lit(batch_id)).write.partitionBy("day", "v")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{out}/buckets"))
    new.unpersist()
    fresh.unpersist()


def load_curve(sums: DataFrame) -> DataFrame:
    return sums.select("prefix", "hour", "readings",
                       ((F.col("load").cast("double") + F.col("huge")) / F.col("readings")).alias("mean_load"),
                       F.col("peak.load").alias("peak_load"), F.col("peak.meter_id").alias("peak_meter"))


def zone_load_stream(spark: SparkSession, source: str, zones: DataFrame, out: str,
                     max_files_per_trigger: int | None = 1) -> DataFrame:
    """Fold what has arrived into the buckets under ``out``; return the curve of all zones and hours."""
    stream = read_stream(spark, source, METER_READINGS, max_files_per_trigger)
    run_available(stream, lambda df, batch_id: zone_load_batch(df, batch_id, out, zones), f"{out}/checkpoint")
    buckets = read_present(spark, f"{out}/buckets")
    if buckets is None:
        return load_curve(hourly_sums(spark.createDataFrame([], METER_READINGS), zones))
    return load_curve(latest_buckets(buckets))


def zone_hourly_load_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each zone's readings, mean and peak load per clock hour, from the telemetry table as a stream."""
    return zone_load_stream(spark, table_path(data_dir, "meter_readings"), read_table(spark, data_dir, "meter_zones"),
                            out_dir or run_dir(spark, "zone_hourly_load"), None)
