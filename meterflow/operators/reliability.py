"""How often and how long meters are without supply, per zone and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import zone_prefix
from meterflow.functions.times import seconds_between
from meterflow.operators.incidents import status_runs
from meterflow.operators.sequential import DEFAULT_CHUNK


def outage_reliability(readings: DataFrame, zones: DataFrame, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Outages and outage hours per zone and calendar month, in total and per meter of the zone.

    ``readings`` are distinct and usable; those of unknown zones are left out. An outage is an unbroken run of
    ``Fault`` readings and lasts to the meter's next reading, or to its own last one if none follows.
    It counts in the month it begins in, its hours in the months they fall into.
    """
    known = readings.join(zones.select("prefix"), zone_prefix("meter_id") == F.col("prefix"))
    meters = known.select("prefix", "meter_id").distinct().groupBy("prefix").agg(F.count("*").alias("meters"))
    outages = status_runs(known, chunk).filter(F.col("status") == "Fault").select(
        zone_prefix("meter_id").alias("prefix"), F.col("first.ts").alias("start"),
        F.coalesce("cleared_at", "last.ts").alias("end"))
    month_of = lambda ts: F.trunc(F.to_date(ts), "month")
    months = F.sequence(month_of("start"), month_of("end"), F.expr("interval 1 month"))
    begins = F.col("month") == month_of("start")
    inside = seconds_between(F.greatest("start", F.col("month").cast("timestamp_ntz")),
                             F.least("end", F.add_months("month", 1).cast("timestamp_ntz")))
    parts = outages.select("*", F.explode(months).alias("month")).select(
        "prefix", "month", begins.alias("begins"), inside.alias("seconds"))
    # An outage that ends as a month begins has no time in it.
    sums = parts.filter(F.col("begins") | (F.col("seconds") > 0)).groupBy("prefix", "month").agg(
        F.count_if("begins").alias("outages"), (F.sum("seconds").cast("double") / 3600).alias("hours"))
    return sums.join(meters, "prefix").select(
        "prefix", "month", "meters", "outages", "hours", (F.col("outages") / F.col("meters")).alias("outages_per_meter"),
        (F.col("hours") / F.col("meters")).alias("hours_per_meter"))
