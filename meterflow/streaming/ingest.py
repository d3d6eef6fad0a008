"""Telemetry ingest: validate, type and de-duplicate readings; fan out logs and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterflow.operators import alerts
from meterflow.plans.telemetry import quarantined_readings, typed_readings
from meterflow.schemas import METER_READINGS
from meterflow.session import run_dir, table_path
from meterflow.sources.tables import read_table
from meterflow.sources.telemetry import usable_readings
from meterflow.streaming.common import new_readings, read_batches, read_stream, run_available, write_batch

TYPED = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("meter_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("load_kw", T.DecimalType(12, 3)), T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType())])


def ingest_batch(batch: DataFrame, batch_id: int, out: str, zones: DataFrame,
                 messages: DataFrame) -> None:
    """One micro-batch: new readings to the typed table, the quarantine, logs and alerts."""
    fresh = new_readings(batch, batch_id, f"{out}/seen")
    write_batch(quarantined_readings(fresh.drop("event_date")), f"{out}/quarantine", batch_id)
    write_batch(typed_readings(fresh), f"{out}/readings", batch_id)
    usable = usable_readings(fresh)
    write_batch(alerts.derive_meter_logs(usable, messages), f"{out}/logs", batch_id)
    write_batch(alerts.derive_alerts(usable, zones, messages), f"{out}/alerts", batch_id)
    fresh.unpersist()


def telemetry_ingest(spark: SparkSession, source: str, zones: DataFrame, out: str,
                     max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the ingest stream over ``source`` until it is drained; return the typed readings.

    ``out`` holds the tables (``readings``, ``quarantine``, ``logs``,
    ``alerts``), the seen-id index and the stream checkpoint; running again
    with the same ``out`` resumes where the checkpoint stopped.
    """
    messages = alerts.message_table(spark)
    stream = read_stream(spark, source, METER_READINGS, max_files_per_trigger)
    run_available(stream, lambda df, bid: ingest_batch(df, bid, out, zones, messages),
                  f"{out}/checkpoint")
    return read_batches(spark, f"{out}/readings", TYPED).select(*TYPED.fieldNames())


def telemetry_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the telemetry table as a stream into a fresh (or given) output folder."""
    out = out_dir or run_dir(spark, "telemetry_ingest")
    return telemetry_ingest(spark, table_path(data_dir, "meter_readings"),
                            read_table(spark, data_dir, "meter_zones"), out, None)
