"""Itemised bills between consecutive register reads, and the reads that cannot be billed.

Money and energy are exact decimals rounded half-up at each step:
``units = current - previous``, ``energy = round(units x rate, 2)``,
``tax = round(energy x tax_pct / 100, 2)``, ``total = energy + tax + fixed``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import zone_prefix
from meterflow.operators.sequential import previous_values

RATE = 50
TAX_PCT = 17
FIXED_CHARGE = Decimal("150.00")


def distinct_reads(reads: DataFrame) -> DataFrame:
    """One read per (meter_id, read_at, register_kwh), keeping the lowest ``read_id``."""
    return reads.groupBy("meter_id", "read_at", "register_kwh").agg(
        F.min("read_id").alias("read_id"))


def paired_reads(reads: DataFrame) -> DataFrame:
    """Present reads with the value and time of the meter's read just before them."""
    present = distinct_reads(reads).filter(F.col("register_kwh").isNotNull())
    return previous_values(present, "meter_id", "read_at", ["read_id"],
                           ["register_kwh", "read_at"])


def itemized_bills(pairs: DataFrame, rate: int | Decimal = RATE, tax_pct: int | Decimal = TAX_PCT,
                   fixed_charge: Decimal = FIXED_CHARGE) -> DataFrame:
    """Bill every accepted pair: the previous read exists and the value did not fall."""
    ok = pairs.filter(F.col("previous_register_kwh").isNotNull()
                      & (F.col("register_kwh") >= F.col("previous_register_kwh")))
    units = (F.col("register_kwh") - F.col("previous_register_kwh")).cast("decimal(18,4)")
    energy = F.round(F.col("units") * F.lit(Decimal(str(rate))), 2).cast("decimal(18,2)")
    tax = F.round(F.col("energy") * F.lit(Decimal(str(tax_pct))) / F.lit(100), 2).cast("decimal(18,2)")
    fixed = F.lit(Decimal(str(fixed_charge))).cast("decimal(18,2)")
    return (ok.select("read_id", "meter_id",
                      F.col("previous_read_at").alias("previous_read_at"), "read_at",
                      F.col("previous_register_kwh").alias("previous_kwh"),
                      F.col("register_kwh").alias("current_kwh"), units.alias("units"))
            .withColumn("energy", energy).withColumn("tax", tax)
            .withColumn("fixed_charge", fixed)
            .withColumn("total", (F.col("energy") + F.col("tax") + F.col("fixed_charge"))
                        .cast("decimal(18,2)")))


def rejected_bills(reads: DataFrame) -> DataFrame:
    """Reads that cannot be billed: ``missing`` values and ``decreasing`` reads."""
    d = distinct_reads(reads)
    missing = d.filter(F.col("register_kwh").isNull()).select(
        "read_id", "meter_id", "read_at", "register_kwh",
        F.lit(None).cast("decimal(18,4)").alias("previous_kwh"), F.lit("missing").alias("reason"))
    pairs = previous_values(d.filter(F.col("register_kwh").isNotNull()), "meter_id", "read_at",
                            ["read_id"], ["register_kwh"])
    falling = pairs.filter(F.col("register_kwh") < F.col("previous_register_kwh")).select(
        "read_id", "meter_id", "read_at", "register_kwh",
        F.col("previous_register_kwh").alias("previous_kwh"), F.lit("decreasing").alias("reason"))
    return missing.unionByName(falling)


def zone_revenue(statements: DataFrame, zones: DataFrame) -> DataFrame:
    """Billed, collected and outstanding money per zone and calendar month.

    Statements without a zone or a time form groups of their own, so totals over all rows are those
    of the whole table. Missing units and amounts count as 0, a missing ``is_paid`` as unpaid.
    """
    amount, paid = F.coalesce("amount", F.lit(0.0)), F.coalesce("is_paid", F.lit(False))
    sums = {"statements": F.lit(1), "units": F.coalesce("units", F.lit(0.0)), "billed": amount,
            "collected": F.when(paid, amount).otherwise(0.0), "outstanding": F.when(paid, 0.0).otherwise(amount)}
    # Summed by the text of the id first, so that few rows are joined with the zones.
    per = statements.groupBy(zone_prefix("meter_id").alias("_raw"), F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        *[F.sum(c).alias(name) for name, c in sums.items()])
    return (per.join(zones.select("prefix", "city"), F.col("_raw") == F.col("prefix"), "left")
            .groupBy("prefix", "city", "month").agg(*[F.sum(name).alias(name) for name in sums]))
