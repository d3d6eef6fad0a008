"""Grid indicators from telemetry: status counts, efficiency, estimated theft loss.

Statuses compare exactly (``theft`` is neither Theft nor Normal). Loss is
``round((5 x theft readings - sum of theft loads) x 720)``, computed in
decimals and rounded half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.functions.rounding import round_half_away
from meterflow.functions.text import load_number, load_value, zone_prefix

EXPECTED_LOAD_KW = 5
LOSS_HOURS = 720
LAST_MONTH_EFFICIENCY = 62


def status_counts(readings: DataFrame, *group: Column | str) -> DataFrame:
    """readings, normal, theft, fault and the exact theft load sum, per group."""
    theft = F.col("status") == "Theft"
    return readings.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "Normal").alias("normal"),
        F.count_if(theft).alias("theft"),
        F.count_if(F.col("status") == "Fault").alias("fault"),
        F.sum(F.when(theft, load_value("current_load"))).alias("theft_load"))


def efficiency(normal: Column, total: Column) -> Column:
    """``round(100 x normal / total)`` half away from zero; 0 when total is 0."""
    ratio = F.try_divide(normal.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.coalesce(round_half_away(ratio), F.lit(0)).cast("int")


def theft_loss(theft: Column, theft_load: Column,
               expected_kw: int = EXPECTED_LOAD_KW, hours: int = LOSS_HOURS) -> Column:
    """Estimated loss; 0 when there is no theft reading."""
    gap = theft.cast("decimal(20,0)") * F.lit(expected_kw) - F.coalesce(theft_load, F.lit(0))
    return F.when(theft > 0, round_half_away(gap * F.lit(hours))).otherwise(F.lit(0)).cast("bigint")


def grid_kpis(readings: DataFrame) -> DataFrame:
    """One row: total, normal, theft, fault, efficiency, loss, loss_abs and leakage."""
    c = status_counts(readings)
    loss = theft_loss(F.col("theft"), F.col("theft_load"))
    return c.select(F.col("total").cast("bigint"), F.col("normal").cast("bigint"),
                    F.col("theft").cast("bigint"), F.col("fault").cast("bigint"),
                    efficiency(F.col("normal"), F.col("total")).alias("efficiency"),
                    loss.alias("loss"), F.abs(loss).alias("loss_abs"),
                    (loss > 0).alias("leakage"))


def kpi_board(readings: DataFrame, alerts: DataFrame, revenue: Decimal | float = 0,
              last_month_eff: int = LAST_MONTH_EFFICIENCY) -> DataFrame:
    """One row: efficiency, loss, active theft cases, revenue and last month's efficiency."""
    k = grid_kpis(readings)
    cases = alerts.agg(F.count_if(F.col("status") == "Theft").alias("active_cases"))
    return k.crossJoin(cases).select(
        "efficiency", "loss", "loss_abs", F.col("active_cases").cast("bigint"),
        F.lit(Decimal(str(revenue))).cast("decimal(18,2)").alias("revenue"),
        F.lit(int(last_month_eff)).cast("int").alias("last_month_eff"),
        (F.col("efficiency") - F.lit(int(last_month_eff))).cast("int").alias("change"))


def map_points(readings: DataFrame) -> DataFrame:
    """One point per reading with both coordinates, classed Theft, Fault or Other."""
    return readings.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "reading_id", F.coalesce("meter_id", F.lit("Unknown")).alias("meter_id"), "lat", "lng",
        F.when(F.col("status") == "Theft", F.lit("Theft"))
        .when(F.col("status") == "Fault", F.lit("Fault")).otherwise(F.lit("Other")).alias("kind"),
        load_number("current_load").alias("load"))


def _by_zone(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Counts per raw prefix (a small table), then matched to zones by a full join."""
    per_prefix = status_counts(readings, zone_prefix(F.col("meter_id")).alias("_raw"))
    return per_prefix.join(zones.select("prefix", "city"), F.col("_raw") == F.col("prefix"), "full")


def zone_status_counts(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone (zones without readings included), plus one NULL zone for the unmatched."""
    j = _by_zone(readings, zones)
    agg = j.groupBy("prefix", "city").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c)
                                           for c in ("total", "normal", "theft", "fault")])
    agg = agg.filter(F.col("prefix").isNotNull() | (F.col("total") > 0))
    return agg.select("prefix", "city", F.col("total").cast("bigint").alias("readings"),
                      F.col("normal").cast("bigint"), F.col("theft").cast("bigint"),
                      F.col("fault").cast("bigint"),
                      efficiency(F.col("normal"), F.col("total")).alias("efficiency"))


def zone_theft_loss(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone: theft readings, exact theft load, loss and its rank by absolute loss."""
    j = _by_zone(readings, zones).filter(F.col("prefix").isNotNull())
    agg = j.groupBy("prefix", "city").agg(F.coalesce(F.sum("theft"), F.lit(0)).alias("theft"),
                                          F.sum("theft_load").alias("_load"))
    load = F.round(F.coalesce(F.col("_load"), F.lit(0)), 3).cast("decimal(18,3)")
    loss = theft_loss(F.col("theft"), F.col("_load"))
    out = agg.select("prefix", "city", F.col("theft").cast("bigint"), load.alias("theft_load"),
                     loss.alias("loss"), F.abs(loss).alias("loss_abs"))
    # One row per zone: the zone table is a small fixed dimension.
    w = Window.orderBy(F.col("loss_abs").desc(), F.col("prefix"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def zone_monthly_theft_loss(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and calendar month of the reading time: theft readings, exact load, loss.

    Readings without a time or a zone are left out; zones and months without
    theft do not appear.
    """
    r = readings.filter(F.col("ts").isNotNull() & (F.col("status") == "Theft")).select(
        zone_prefix(F.col("meter_id")).alias("_raw"),
        F.trunc(F.to_date("ts"), "month").alias("month"),
        load_value("current_load").alias("_load"))
    per = r.groupBy("_raw", "month").agg(F.count(F.lit(1)).alias("theft"), F.sum("_load").alias("_sum"))
    j = per.join(zones.select("prefix", "city"), F.col("_raw") == F.col("prefix"))
    loss = theft_loss(F.col("theft"), F.col("_sum"))
    return j.select("prefix", "city", "month", F.col("theft").cast("bigint"),
                    F.round("_sum", 3).cast("decimal(18,3)").alias("theft_load"),
                    loss.alias("loss"), F.abs(loss).alias("loss_abs"))
