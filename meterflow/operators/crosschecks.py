"""Telemetry held against what people and registers report: fault tickets and register reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import load_number, load_value, trimmed_meter_id, zone_prefix
from meterflow.functions.times import seconds_between
from meterflow.operators.metering import energy_delta
from meterflow.operators.ranking import exact_quantiles
from meterflow.operators.timeline import latest, total, until

HIGH_LOAD_KW = 5.0


def check_fault_reports(tickets: DataFrame, readings: DataFrame) -> DataFrame:
    """Every ticket beside its meter's last reading at or before the report.

    ``confirmed`` tells whether that reading shows what was reported: no load, a load above
    ``HIGH_LOAD_KW``, or a fault. It is NULL for other types and without a reading.
    ``readings`` are distinct; meter ids are trimmed on both sides.
    """
    marks = tickets.select("fault_id", trimmed_meter_id().alias("meter_id"), "type", "ts")
    events = readings.withColumn("meter_id", trimmed_meter_id())
    found = until(marks, events, "meter_id", "ts", reading=latest("ts", "reading_id", "status", "current_load"))
    seen, load = F.col("reading").isNotNull(), F.when(F.col("reading").isNotNull(), load_number("reading.current_load"))
    confirmed = (F.when(F.col("type") == "NO_LOAD", load == 0).when(F.col("type") == "HIGH_LOAD", load > HIGH_LOAD_KW)
                 .when(F.col("type") == "POWER_FAULT", F.col("reading.status").eqNullSafe("Fault")))
    return found.select("fault_id", "meter_id", "type", "ts", F.col("reading.reading_id").alias("reading_id"),
                        F.col("reading.ts").alias("reading_ts"), F.col("reading.status").alias("reading_status"),
                        load.alias("load_kw"), F.when(seen, confirmed).alias("confirmed"))


def compare_registers(reads: DataFrame, readings: DataFrame) -> DataFrame:
    """The energy between consecutive register reads beside the telemetry's for the same time.

    Reads sent twice count once, those without a value not at all. The telemetry of an
    interval, open at its start, is the difference of two running totals.
    """
    once = (reads.filter(F.col("register_kwh").isNotNull())
            .groupBy(trimmed_meter_id().alias("meter_id"), "read_at", "register_kwh").agg(F.min("read_id").alias("read_id")))
    events = readings.select(trimmed_meter_id().alias("meter_id"), F.col("ts").alias("read_at"), "current_load")
    upto = until(once, events, "meter_id", "read_at", count=total(F.lit(1).cast("long")),
                 kwh=total(energy_delta(load_value("current_load"))))
    # A meter has few register reads, and all its telemetry is summed by now.
    order = Window.partitionBy("meter_id").orderBy("read_at", "read_id")
    step = lambda c: F.coalesce(c, F.lit(0)) - F.coalesce(F.lag(c).over(order), F.lit(0))
    steps = upto.select("read_id", "meter_id", F.lag("read_at").over(order).alias("previous_read_at"), "read_at",
                        (F.col("register_kwh") - F.lag("register_kwh").over(order)).cast("decimal(19,4)").alias("register_units"),
                        step(F.col("count")).alias("readings"), step(F.col("kwh")).alias("energy"),
                        F.row_number().over(order).alias("place"))
    return steps.filter(F.col("place") > 1).select(
        "read_id", "meter_id", "previous_read_at", "read_at", "register_units", "readings",
        F.col("energy").cast("double").alias("telemetry_kwh"),
        (F.col("energy") - F.col("register_units")).cast("double").alias("gap"))


def fault_turnaround(tickets: DataFrame, zones: DataFrame) -> DataFrame:
    """Tickets per zone and type, and the hours that resolved ones took.

    Hours are counted where a resolved ticket has both times. Tickets without a zone and those without a type form
    groups of their own.
    """
    resolved = F.col("status") == "Resolved"
    seconds = seconds_between(F.col("ts"), F.col("resolved_at")).cast("double")
    z = zones.select("prefix", "city")
    t = tickets.join(z, zone_prefix("meter_id") == z["prefix"], "left").select(
        "prefix", "city", "type", "status", "consumer_ack", F.when(resolved, seconds / 3600).alias("hours"))
    key = ["prefix", "type"]
    counts = t.groupBy(*key, "city").agg(
        F.count("*").alias("tickets"), F.count_if(F.col("status") == "Pending").alias("pending"),
        F.count_if(resolved).alias("resolved"), F.count_if(resolved & F.col("consumer_ack")).alias("acknowledged"),
        F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))
    median = exact_quantiles(t, "hours", {"median_hours": 0.5}, key, ["median_hours"]).toDF("_prefix", "_type", "median_hours")
    same = F.col("prefix").eqNullSafe(F.col("_prefix")) & F.col("type").eqNullSafe(F.col("_type"))
    return counts.join(median, same, "left").select("prefix", "city", "type", "tickets", "pending", "resolved", "acknowledged",
                                                    "mean_hours", "median_hours", "max_hours")
