"""Theft and outage incidents: unbroken runs of alarming readings.

A meter's readings are split into chunks of time, and runs of one status are found in each.
Runs in the middle of a chunk are complete. Only the first and the last run of every chunk can go
on in a neighbour; those few rows are put in order per meter and joined where they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import zone_prefix
from meterflow.operators.sequential import CHUNK_FORMATS, DEFAULT_CHUNK

ALARMS = ("Theft", "Fault")


def status_runs(readings: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """``meter_id, status, first, last, readings, cleared_at`` of every unbroken run of an alarming status.

    ``readings`` are distinct and usable. ``first`` and ``last`` hold ``ts`` and ``reading_id`` of the run's ends;
    ``cleared_at`` is the time of the meter's next reading, if there is one.
    """
    r = readings.select("meter_id", F.struct("ts", "reading_id").alias("at"), F.date_format(
        "ts", CHUNK_FORMATS[chunk]).alias("chunk"), F.when(F.col("status").isin(*ALARMS), F.col("status")).alias("status"))
    order = Window.partitionBy("meter_id", "chunk").orderBy("at")
    changed = F.row_number().over(order) == 1
    changed |= ~F.col("status").eqNullSafe(F.lag("status").over(order))
    runs = (r.select("*", F.lead("at.ts").over(order).alias("next"), changed.cast("int").alias("changed"))
            .withColumn("run", F.sum("changed").over(order))
            .groupBy("meter_id", "chunk", "run", "status")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("readings"),
                 F.max_by("next", "at").alias("next")))
    is_border = (F.col("run") == 1) | F.col("next").isNull()
    columns = ["meter_id", "status", "first", "last", "readings"]
    inner = runs.filter(~is_border & F.col("status").isNotNull()).select(*columns, F.col("next").alias("cleared_at"))
    by_meter = Window.partitionBy("meter_id").orderBy("first")
    # Only a chunk's first run can go on with the run before it.
    goes_on = (F.col("run") == 1) & F.col("status").eqNullSafe(F.lag("status").over(by_meter))
    joined = (runs.filter(is_border)
              .select(*columns, F.coalesce("next", F.lead("first.ts").over(by_meter)).alias("next"),
                      (~goes_on).cast("int").alias("starts"))
              .withColumn("incident", F.sum("starts").over(by_meter)).filter(F.col("status").isNotNull())
              .groupBy("meter_id", "incident", "status")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings"),
                   F.max_by("next", "last").alias("cleared_at")))
    return inner.unionByName(joined.select(*columns, "cleared_at"))


def meter_incidents(readings: DataFrame, zones: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """One row per incident, with the area of the meter's zone.

    Zones are a small dimension; the planner broadcasts them by their measured size.
    """
    area = zones.select("prefix", "area")
    return (status_runs(readings, chunk).join(area, zone_prefix("meter_id") == F.col("prefix"), "left")
            .select(F.col("first.reading_id").alias("first_reading_id"), "meter_id", "status",
                    F.col("first.ts").alias("started_at"), F.col("last.ts").alias("last_seen_at"), "cleared_at",
                    "readings", "area"))
