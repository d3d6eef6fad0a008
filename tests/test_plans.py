"""Plan checks: no Python UDFs, pushed filters, pruned scans, no global windows on facts."""

from __future__ import annotations

import pytest

from meterflow.plans import consumption, telemetry, views
from tests.conftest import data_root

SF = str(data_root() / "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    consumption.top_suspects, consumption.feature_summary, consumption.load_profile,
    telemetry.accumulate_energy, telemetry.kpi_board, telemetry.zone_theft_loss,
    views.alert_feed, views.meter_log_history, views.resolved_fault_groups])
def test_no_python_udf(spark, query):
    p = plan(query(spark, SF))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_is_pruned_and_filters_pushed(spark):
    p = plan(views.pending_faults(spark, SF))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Pending)]" in p
    p = plan(telemetry.load_by_time_band(spark, SF))
    assert "ReadSchema: struct<reading_id:bigint,ts:timestamp_ntz,current_load:string>" in p


def test_per_meter_running_sum_is_chunked(spark):
    p = plan(telemetry.accumulate_energy(spark, SF))
    # The per-reading window is partitioned by meter and time chunk, not by meter alone.
    assert "_chunk" in p


def test_running_energy_shares_its_deduplication(spark):
    df = telemetry.accumulate_energy(spark, SF)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The readings are de-duplicated by one shuffle that both branches read.
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet [reading_id") == 1
