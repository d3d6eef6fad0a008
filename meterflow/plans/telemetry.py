"""Queries over raw telemetry: typed readings, energy, zones, logs, alerts and grid indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import load_kw
from meterflow.operators import alerts, kpis, metering, quality
from meterflow.sources.tables import read_table
from meterflow.sources.telemetry import distinct_readings, read_readings, usable_readings


def typed_readings(raw: DataFrame) -> DataFrame:
    """Validated, typed, de-duplicated readings (the ingest table's schema)."""
    r = usable_readings(distinct_readings(raw))
    return r.select("reading_id", "meter_id", "ts", F.coalesce("status", F.lit("")).alias("status"),
                    load_kw("current_load").alias("load_kw"), "lat", "lng")


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Distinct readings lacking a meter id or a time, kept aside with a reason."""
    r = distinct_readings(raw)
    blank = F.col("meter_id").isNull() | (F.trim("meter_id") == "")
    return r.filter(blank | F.col("ts").isNull()).withColumn(
        "reason", F.when(blank, F.lit("missing meter id")).otherwise(F.lit("missing time")))


def telemetry_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from the telemetry table in one batch."""
    return typed_readings(read_readings(spark, data_dir))


def accumulate_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running energy and bill estimate per reading, 7 seconds per reading."""
    r = usable_readings(distinct_readings(read_readings(spark, data_dir),
                                          "reading_id", "meter_id", "ts", "current_load"))
    return metering.accumulate_energy(r, read_table(spark, data_dir, "meter_state"))


def load_by_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed load by tariff band."""
    r = distinct_readings(read_readings(spark, data_dir), "reading_id", "ts", "current_load")
    return metering.load_by_time_band(r)


def attach_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, area and in-box check per reading."""
    r = distinct_readings(read_readings(spark, data_dir), "reading_id", "meter_id", "lat", "lng")
    return metering.attach_zone(r, read_table(spark, data_dir, "meter_zones"))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points for readings with both coordinates."""
    r = distinct_readings(read_readings(spark, data_dir), "reading_id", "meter_id", "lat", "lng",
                          "status", "current_load")
    return kpis.map_points(r)


def derive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One warning alert per Theft or Fault reading."""
    r = usable_readings(distinct_readings(read_readings(spark, data_dir)))
    return alerts.derive_alerts(r, read_table(spark, data_dir, "meter_zones"),
                                alerts.message_table(spark))


def derive_meter_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One meter log per reading."""
    r = usable_readings(distinct_readings(read_readings(spark, data_dir), "reading_id",
                                          "meter_id", "ts", "status", "current_load"))
    return alerts.derive_meter_logs(r, alerts.message_table(spark))


def _kpi_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_readings(read_readings(spark, data_dir), "reading_id", "status", "current_load")


def grid_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status counts, efficiency and theft loss over all readings."""
    return kpis.grid_kpis(_kpi_readings(spark, data_dir))


def kpi_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row admin board."""
    return kpis.kpi_board(_kpi_readings(spark, data_dir), read_table(spark, data_dir, "alerts"))


def zone_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status counts and efficiency per zone."""
    r = distinct_readings(read_readings(spark, data_dir), "reading_id", "meter_id", "status",
                          "current_load")
    return kpis.zone_status_counts(r, read_table(spark, data_dir, "meter_zones"))


def zone_theft_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated theft loss per zone, ranked."""
    r = distinct_readings(read_readings(spark, data_dir), "reading_id", "meter_id", "status",
                          "current_load")
    return kpis.zone_theft_loss(r, read_table(spark, data_dir, "meter_zones"))


def telemetry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts for raw telemetry."""
    return quality.telemetry_validation(read_readings(spark, data_dir),
                                        read_table(spark, data_dir, "meter_zones"))


def meter_state_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next meter snapshot from all telemetry in one batch."""
    r = usable_readings(distinct_readings(read_readings(spark, data_dir)))
    return metering.merge_meter_state(metering.meter_totals(r),
                                      read_table(spark, data_dir, "meter_state"),
                                      read_table(spark, data_dir, "meter_zones"))


def zone_monthly_theft_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated theft loss per zone and month, to follow where losses grow."""
    r = distinct_readings(read_readings(spark, data_dir), "reading_id", "meter_id", "ts", "status",
                          "current_load")
    return kpis.zone_monthly_theft_loss(r, read_table(spark, data_dir, "meter_zones"))


def meter_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, readings, mean and peak load per meter and day."""
    r = usable_readings(distinct_readings(read_readings(spark, data_dir), "reading_id", "meter_id",
                                          "ts", "current_load"))
    return metering.daily_energy(r)
