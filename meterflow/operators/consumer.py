"""Consumer-facing views: meter cards, billing statements, usage bars and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterflow.functions.formats import card_time_text
from meterflow.operators.sequential import newest_first

DASH = "—"
DEFAULT_ADMIN_ID = "ADMIN-001"
BAR_FULL_UNITS = 500.0
TREND_PERIODS = 3


def meter_cards(meter_state: DataFrame, typed_ids: DataFrame) -> DataFrame:
    """Cards for ids typed by consumers (column ``meter_id``): trimmed, blanks dropped, repeats once."""
    ids = (typed_ids.select(F.trim("meter_id").alias("meter_id"))
           .filter(F.col("meter_id").isNotNull() & (F.col("meter_id") != "")).distinct())
    s = meter_state.withColumn("_found", F.lit(True))
    j = ids.join(s, "meter_id", "left")
    found = F.col("_found").isNotNull()
    on = lambda c: F.when(found, c)
    return j.select(
        "meter_id", found.alias("found"),
        on(F.coalesce("load_kw", F.lit(0.0))).alias("load_kw"),
        on(F.coalesce("units", F.lit(0.0))).alias("units"),
        on(F.coalesce("bill_est", F.lit(0)).cast("bigint")).alias("bill_est"),
        on(F.coalesce("status", F.lit("Normal"))).alias("status"),
        on(F.coalesce("area", F.lit(DASH))).alias("area"),
        on(F.coalesce("city", F.lit(DASH))).alias("city"),
        on(F.coalesce(card_time_text("ts"), F.lit(DASH))).alias("updated_text"))


def usage_statements(usage: DataFrame) -> DataFrame:
    """Each meter's billing periods newest first, with display title, amount and flags."""
    u = usage.filter(F.col("ts").isNotNull())
    ranked = newest_first(u, "ts", [F.desc("period_id")], ["meter_id"])
    return ranked.select(
        "period_id", "meter_id", "position", "ts",
        F.coalesce("label", "month", F.lit(DASH)).alias("title"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce(F.col("amount").cast("bigint"), F.lit(0)).cast("bigint").alias("amount_shown"),
        F.coalesce("is_paid", F.lit(False)).alias("paid"),
        F.coalesce(F.col("theft_risk") == "High", F.lit(False)).alias("high_risk"),
        F.coalesce("confidence", F.lit(0)).cast("int").alias("confidence"))


def usage_trend(usage: DataFrame, periods: int = TREND_PERIODS,
                full_units: float = BAR_FULL_UNITS) -> DataFrame:
    """Each meter's latest periods, oldest first, as bars scaled to ``full_units``.

    The per-meter top-k is a ``row_number`` filter, which Spark limits on the
    map side before the shuffle, so a meter with many periods sends at most
    ``periods`` rows per task.
    """
    w = Window.partitionBy("meter_id").orderBy(F.col("ts").desc(), F.col("period_id").desc())
    top = (usage.filter(F.col("ts").isNotNull())
           .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= periods))
    k = F.count(F.lit(1)).over(Window.partitionBy("meter_id"))
    units = F.coalesce(F.col("units"), F.lit(0.0))
    bar = F.least(F.greatest(units / F.lit(full_units), F.lit(0.1)), F.lit(1.0))
    return top.withColumn("_k", k).select(
        "meter_id", (F.col("_k") - F.col("_rn") + 1).cast("int").alias("bar_index"), "period_id",
        F.col("units"), bar.alias("bar"),
        F.coalesce(F.col("theft_risk") == "High", F.lit(False)).alias("high_risk"))


def user_profiles(users: DataFrame, meter_state: DataFrame,
                  default_admin_id: str = DEFAULT_ADMIN_ID) -> DataFrame:
    """Profile cards: role, and the admin id or the area and city of the user's meter."""
    s = meter_state.select(F.col("meter_id").alias("_sid"), F.col("area").alias("_a"),
                           F.col("city").alias("_c"))
    j = users.join(s, users["meter_id"] == s["_sid"], "left")
    role = F.coalesce(F.col("role"), F.lit("consumer"))
    admin = role == "admin"
    return j.select(
        "uid", role.alias("role"), "meter_id",
        F.when(admin, F.coalesce("admin_id", F.lit(default_admin_id))).alias("admin_id"),
        F.when(~admin, F.coalesce("_a", F.lit(DASH))).alias("area"),
        F.when(~admin, F.coalesce("_c", F.lit(DASH))).alias("city"))
