"""Fleet billing from register reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import billing
from meterflow.session import run_dir
from meterflow.sources.tables import read_table


def rejected_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register reads that cannot be billed, with the reason."""
    return billing.rejected_bills(read_table(spark, data_dir, "register_reads"))


def itemized_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """One itemised bill per accepted pair of consecutive reads."""
    return billing.itemized_bills(billing.paired_reads(read_table(spark, data_dir, "register_reads")))


def fleet_billing_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      rate: int = billing.RATE, tax_pct: int = billing.TAX_PCT,
                      fixed_charge=billing.FIXED_CHARGE) -> DataFrame:
    """Bill every meter between consecutive reads; write bills and rejects.

    Writes ``bills`` and ``rejects`` (read_id and reason) under ``out_dir``
    (a fresh folder under the shared checkpoint folder by default) and
    returns the written bill table.
    """
    out = out_dir or run_dir(spark, "fleet_billing")
    reads = read_table(spark, data_dir, "register_reads")
    bills = billing.itemized_bills(billing.paired_reads(reads), rate, tax_pct, fixed_charge)
    bills.write.mode("errorifexists").parquet(f"{out}/bills")
    (billing.rejected_bills(reads).select("read_id", "meter_id", "reason")
     .write.mode("errorifexists").parquet(f"{out}/rejects"))
    return spark.read.parquet(f"{out}/bills").select(
        "read_id", "meter_id", "previous_read_at", "read_at", "previous_kwh", "current_kwh",
        "units", "energy", "tax", "fixed_charge", "total").withColumn(
        "fixed_charge", F.col("fixed_charge").cast("decimal(18,2)"))
