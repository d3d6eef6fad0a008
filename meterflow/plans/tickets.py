"""Fault-ticket snapshot refresh from consumer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import faults
from meterflow.session import run_dir
from meterflow.sources.tables import read_table


def fault_ticket_refresh_job(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Open pending tickets for new reports and write the next ticket snapshot.

    Writes ``tickets`` (the new snapshot, never over the table read),
    ``rejected`` (reports without a meter id, with the reason) and
    ``absorbed`` (reports folded into an existing pending ticket, with its id)
    under ``out_dir``, and returns the new snapshot as written.
    """
    out = out_dir or run_dir(spark, "fault_ticket_refresh")
    snapshot, rejected, absorbed = faults.submit_faults(
        read_table(spark, data_dir, "fault_tickets"), read_table(spark, data_dir, "fault_requests"))
    snapshot.write.mode("errorifexists").parquet(f"{out}/tickets")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    absorbed.write.mode("errorifexists").parquet(f"{out}/absorbed")
    return spark.read.parquet(f"{out}/tickets")
