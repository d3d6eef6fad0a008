"""Running meter state and grid indicators over the telemetry stream.

Each micro-batch reduces its new readings to small partial aggregates (per
meter, or one row for the grid), folds them into the running table of the
previous batch and writes the result as version ``v=<batch id>``. Partial
aggregates over disjoint readings add up, so the final version equals the
batch computation over all readings, whatever the order or the batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import load_value
from meterflow.operators import kpis, metering
from meterflow.schemas import METER_READINGS
from meterflow.session import run_dir, table_path
from meterflow.sources.tables import read_table
from meterflow.sources.telemetry import usable_readings
from meterflow.streaming.common import (latest_version, new_readings, previous_version, read_stream,
                                        run_available)


def _fold(spark: SparkSession, root: str, batch_id: int, partial: DataFrame, combine) -> DataFrame:
    prev = previous_version(spark, root, batch_id)
    running = partial if prev is None else combine(spark.read.parquet(prev), partial)
    running.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
    return spark.read.parquet(f"{root}/v={batch_id}")


def meter_state_batch(batch: DataFrame, batch_id: int, out: str, meter_state: DataFrame,
                      zones: DataFrame) -> None:
    spark = batch.sparkSession
    fresh = new_readings(batch, batch_id, f"{out}/seen")
    totals = _fold(spark, f"{out}/totals", batch_id, metering.meter_totals(usable_readings(fresh)),
                   metering.add_totals)
    snapshot = metering.merge_meter_state(totals, meter_state, zones)
    snapshot.write.mode("overwrite").parquet(f"{out}/snapshot/v={batch_id}")
    fresh.unpersist()


def meter_state_stream(spark: SparkSession, source: str, meter_state: DataFrame, zones: DataFrame,
                       out: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Fold the stream into per-meter totals and write a new snapshot per batch; return the latest.

    A stream with no batch yet returns the stored snapshot unchanged in the
    output schema.
    """
    stream = read_stream(spark, source, METER_READINGS, max_files_per_trigger)
    run_available(stream, lambda df, bid: meter_state_batch(df, bid, out, meter_state, zones),
                  f"{out}/checkpoint")
    latest = latest_version(spark, f"{out}/snapshot")
    if latest is None:
        empty = metering.meter_totals(spark.createDataFrame([], METER_READINGS))
        return metering.merge_meter_state(empty, meter_state, zones)
    return spark.read.parquet(latest)


def meter_state_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep each meter's energy, bill and latest reading current across the telemetry stream."""
    out = out_dir or run_dir(spark, "meter_state_stream")
    return meter_state_stream(spark, table_path(data_dir, "meter_readings"),
                              read_table(spark, data_dir, "meter_state"),
                              read_table(spark, data_dir, "meter_zones"), out, None)


def _grid_partial(readings: DataFrame) -> DataFrame:
    theft = F.col("status") == "Theft"
    return readings.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "Normal").alias("normal"),
        F.count_if(theft).alias("theft"), F.count_if(F.col("status") == "Fault").alias("fault"),
        F.coalesce(F.sum(F.when(theft, load_value("current_load"))),
                   F.lit(0).cast("decimal(38,18)")).cast("decimal(38,18)").alias("theft_load"))


def _add_grid(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).agg(*[F.sum(c).alias(c) for c in ("total", "normal", "theft", "fault")],
                                F.sum("theft_load").cast("decimal(38,18)").alias("theft_load"))


def grid_kpi_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    fresh = new_readings(batch, batch_id, f"{out}/seen")
    _fold(spark, f"{out}/counts", batch_id, _grid_partial(fresh), _add_grid)
    fresh.unpersist()


def grid_kpis_from_counts(counts: DataFrame) -> DataFrame:
    loss = kpis.theft_loss(F.col("theft"), F.col("theft_load"))
    return counts.select(F.col("total").cast("bigint"), F.col("normal").cast("bigint"),
                         F.col("theft").cast("bigint"), F.col("fault").cast("bigint"),
                         kpis.efficiency(F.col("normal"), F.col("total")).alias("efficiency"),
                         loss.alias("loss"), F.abs(loss).alias("loss_abs"), (loss > 0).alias("leakage"))


def grid_kpi_stream(spark: SparkSession, source: str, out: str,
                    max_files_per_trigger: int | None = 1) -> DataFrame:
    """Keep status counts, efficiency and theft loss current; return the latest KPI row."""
    stream = read_stream(spark, source, METER_READINGS, max_files_per_trigger)
    run_available(stream, lambda df, bid: grid_kpi_batch(df, bid, out), f"{out}/checkpoint")
    latest = latest_version(spark, f"{out}/counts")
    counts = (spark.read.parquet(latest) if latest else
              _grid_partial(spark.createDataFrame([], METER_READINGS)))
    return grid_kpis_from_counts(counts)


def grid_kpi_stream_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Grid indicators over the telemetry table consumed as a stream."""
    out = out_dir or run_dir(spark, "grid_kpi_stream")
    return grid_kpi_stream(spark, table_path(data_dir, "meter_readings"), out, None)
