"""Loads with many digits or of a size that no meter has; all made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterflow.operators import alerts, features, kpis
from meterflow.plans import consumption
from meterflow.schemas import METER_READINGS

LOADS = ["1.23456789", "1e10", "1e20", "ERR"]


@pytest.fixture(scope="module")
def readings(spark):
    at = datetime(2026, 1, 1, 12)
    return spark.createDataFrame([(i, f"MTR-NRV-{i}", at, "Normal", load, 1.0, 2.0) for i, load in enumerate(LOADS)],
                                 METER_READINGS)


def test_losses_come_from_unrounded_loads(spark):
    one = spark.createDataFrame([(1, "MTR-NRV-1", datetime(2026, 1, 1), "Theft", "4.9993055", 1.0, 2.0)], METER_READINGS)
    assert kpis.grid_kpis(one).first().loss == 1


def test_logs_survive_a_message_table_without_the_normal_text(spark, readings):
    messages = alerts.message_table(spark).filter("status <> 'Normal'")
    assert alerts.derive_meter_logs(readings, messages).count() == len(LOADS)


def test_profiles_have_every_day_without_consumers(spark, tmp_path):
    spark.createDataFrame([], "cons_no string, flag string, d_1 string, d_2 string").write.parquet(
        f"{tmp_path}/daily_consumption.parquet")
    rows = consumption.load_profile(spark, str(tmp_path)).orderBy("day_idx").collect()
    assert [tuple(r) for r in rows] == [(0, "d_1", 0, None), (1, "d_2", 0, None)]
    assert consumption.load_profile_by_class(spark, str(tmp_path)).count() == 2


def test_a_huge_cell_does_not_end_the_summary(spark):
    rows = spark.createDataFrame([(0, 1e30), (0, 1.0)], "flag int, x double")
    assert rows.agg(features.exact_mean(F.col("x"), 2)).first()[0] == pytest.approx(5e29)
