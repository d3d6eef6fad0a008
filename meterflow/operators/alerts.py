"""Alerts and meter logs: derived from telemetry, listed and counted for the screens."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.formats import short_time_text
from meterflow.functions.text import load_number, zone_prefix
from meterflow.operators.sequential import newest_first

# Default message table keyed by exact meter status: (title, description).
DEFAULT_MESSAGES: Mapping[str, tuple[str, str]] = {
    "Normal": ("Routine Check", "Reading within expected range."),
    "Theft": ("Theft Suspected", "Consumption pattern suggests tampering."),
    "Fault": ("Supply Fault", "Meter reports no load."),
}
ALERT_STATUSES = ("Theft", "Fault")


def message_table(spark: SparkSession,
                  messages: Mapping[str, tuple[str, str]] = DEFAULT_MESSAGES) -> DataFrame:
    """``status, title, description`` rows from a mapping (a handful of rows)."""
    return spark.createDataFrame([(k, t, d) for k, (t, d) in messages.items()],
                                 "status string, title string, description string")


def derive_alerts(readings: DataFrame, zones: DataFrame, messages: DataFrame) -> DataFrame:
    """One ``Warning`` alert per Theft or Fault reading, addressed by its zone's area.

    ``readings`` are distinct usable readings. Fault alerts start read, theft
    alerts unread; ``alert_id`` is the reading id.
    """
    r = readings.filter(F.col("status").isin(*ALERT_STATUSES))
    z = zones.select(F.col("prefix").alias("_zp"), F.col("area").alias("address"))
    m = F.broadcast(messages.filter(F.col("status").isin(*ALERT_STATUSES)))
    return (r.join(z, zone_prefix(F.col("meter_id")) == F.col("_zp"), "left")
            .join(m, "status", "left")
            .select(F.col("reading_id").alias("alert_id"), "meter_id", "status",
                    F.lit("Warning").alias("type"), "title", "description", "address",
                    F.lit(None).cast("string").alias("location"),
                    (F.col("status") == "Fault").alias("is_read"), "lat", "lng", "ts"))


def derive_meter_logs(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """One log per reading with the message for its exact status (the Normal one otherwise)."""
    m = F.broadcast(messages.select(F.col("status").alias("_ms"), F.col("title").alias("_t"),
                                    F.col("description").alias("_d")))
    normal = F.broadcast(messages.filter(F.col("status") == "Normal")
                         .select(F.col("title").alias("_nt"), F.col("description").alias("_nd")))
    status = F.coalesce(F.col("status"), F.lit(""))
    return (readings.withColumn("status", status)
            .join(m, F.col("status") == F.col("_ms"), "left").join(normal, F.lit(True), "left")
            .select(F.col("reading_id").alias("log_id"), "meter_id",
                    load_number("current_load").alias("load_value"), "status",
                    F.coalesce("_t", "_nt").alias("title"),
                    F.coalesce("_d", "_nd").alias("description"),
                    (F.col("status") == "Theft").alias("is_critical"), "ts"))


def alert_feed(alerts: DataFrame, unread_only: bool = False) -> DataFrame:
    """Alerts newest first with display defaults and a status label.

    ``position`` counts by (ts desc, alert_id desc), within chunks of time and across them,
    rather than in a single-partition window.
    """
    a = alerts.filter(F.col("ts").isNotNull())
    if unread_only:
        a = a.filter(F.col("is_read") == F.lit(False))
    status = F.lower(F.col("status"))
    shown = a.select(
        "alert_id", "ts",
        F.coalesce("meter_id", F.lit("Unknown")).alias("meter_id"),
        F.when(status == "theft", F.lit("Theft Detected"))
        .when(status == "fault", F.lit("Fault Detected")).otherwise(F.lit("Normal")).alias("label"),
        F.coalesce("type", F.lit("Warning")).alias("type"),
        F.coalesce("description", F.lit("No details provided")).alias("description"),
        F.coalesce("location", "address", F.lit("Address not found")).alias("place"),
        F.coalesce("is_read", F.lit(False)).alias("is_read"))
    ranked = newest_first(shown, "ts", [F.desc("alert_id")])
    return ranked.select("position", "alert_id",
                         "meter_id", "label", "type", "description", "place", "is_read", "ts")


def alert_counts(alerts: DataFrame) -> DataFrame:
    """One row: unread (is_read exactly false), theft and fault alerts by exact status."""
    return alerts.agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread"),
                      F.count_if(F.col("status") == "Theft").alias("theft"),
                      F.count_if(F.col("status") == "Fault").alias("fault"))


def mark_alerts_read(alerts: DataFrame, alert_ids: DataFrame) -> DataFrame:
    """Set ``is_read`` for the listed ``alert_id`` values; others stay as they were.

    Repeated and unknown ids change nothing, so applying a list twice is the
    same as once.
    """
    ids = alert_ids.select("alert_id").distinct().withColumn("_hit", F.lit(True))
    cols = [c for c in alerts.columns]
    return (alerts.join(ids, "alert_id", "left")
            .withColumn("is_read", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_read")))
            .select(*cols))


def meter_log_history(logs: DataFrame) -> DataFrame:
    """Each meter's logs newest first, with display defaults, a time text and confidence."""
    l = logs.filter(F.col("ts").isNotNull()).withColumn(
        "status", F.coalesce("status", F.lit("Normal")))
    ranked = newest_first(l, "ts", [F.desc("log_id")], ["meter_id"])
    confidence = F.when((F.col("ml_confidence") > 0) & (F.col("status") != "Normal"),
                        F.col("ml_confidence"))
    return ranked.select("meter_id", "position",
                         "log_id", "ts", short_time_text("ts").alias("time_text"), "status",
                         F.coalesce("title", F.lit("Incident")).alias("title"), "description",
                         F.coalesce("is_critical", F.lit(False)).alias("is_critical"),
                         confidence.cast("int").alias("confidence"))


def meter_log_stats(logs: DataFrame, meter_state: DataFrame) -> DataFrame:
    """Per meter in the snapshot or the logs: events, mean load over all events, theft count, state.

    A log's load is its parsed value, or 0 when null or junk; such logs still
    count as events.
    """
    per = logs.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(load_number("load_value")).alias("_load"),
        F.count_if(F.col("status") == "Theft").alias("theft_count"))
    meters = meter_state.select("meter_id").distinct()
    j = meters.join(per, "meter_id", "full")
    events = F.coalesce(F.col("events"), F.lit(0)).cast("bigint")
    return j.select("meter_id", events.alias("events"),
                    F.coalesce(F.col("_load").cast("double") / F.col("events"),
                               F.lit(0.0)).alias("avg_load"),
                    F.coalesce("theft_count", F.lit(0)).cast("bigint").alias("theft_count"),
                    F.when(events > 0, F.lit("Active")).otherwise(F.lit("Offline")).alias("state"))
