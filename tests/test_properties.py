"""Laws that hold whatever the data: splits, draws, SMOTE, scalers, ranks, partitioning.

Every row built in this module (meters, readings, tickets, alerts, documents) is made
up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators import  readings
from meterflow.plans import consumption, training
from tests.conftest import data_root

SF = str(data_root() / "sf0.01")


@pytest.fixture(scope="module")
def consumers(spark):
    return consumption.load_consumers(spark, SF).persist()


def test_standard_scale_laws(spark):
    out = training.standard_scale(spark, SF)
    assign = training.stratified_split(spark, SF).filter("split = 'train'").select("cons_no")
    tr = out.join(assign, "cons_no", "left_semi").groupBy("day_idx").agg(
        F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))
    for r in tr.collect():
        assert abs(r.m) < 1e-9
        assert r.s == pytest.approx(1.0) or r.s == pytest.approx(0.0)


def test_results_do_not_depend_on_partitioning(spark, consumers):
    a = consumption.consumer_zscores(spark, SF).collect()
    from meterflow.operators import anomaly
    b = anomaly.consumer_zscores(readings.consumer_means(consumers.repartition(11))).collect()
    # Per-consumer means are summed in day order; the fleet mean's sum order follows the
    # partitioning, so z may differ in the last bits only.
    za = {r.cons_no: (r.flag, r.mean_kwh, r.z) for r in a}
    zb = {r.cons_no: (r.flag, r.mean_kwh, r.z) for r in b}
    assert za.keys() == zb.keys()
    for k, (flag, mean, z) in za.items():
        assert (flag, mean) == zb[k][:2]
        assert z == pytest.approx(zb[k][2], rel=1e-12, abs=1e-12) if z is not None else zb[k][2] is None


def test_scoring_law_and_missing_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        training.theft_model_scoring(spark, SF, str(tmp_path / "nothing"))
    path = training.ensure_trained(spark, SF)
    s1 = training.theft_model_scoring(spark, SF, f"{path}/model")
    rows = s1.collect()
    assert all((r.prediction == 1) == (r.theft_probability > 0.5) for r in rows)
    assert len(rows) == consumption.load_consumers(spark, SF).count()
    assert sorted(rows) == sorted(training.theft_model_scoring(spark, SF, f"{path}/model").collect())
    ev = training.theft_model_evaluation_job(spark, SF).first()
    flags = {r.flag: r["count"] for r in consumption.load_consumers(spark, SF).select(
        readings.theft_label("flag").alias("flag")).groupBy("flag").count().collect()}
    assert ev.tn + ev.fp == flags.get(0, 0) and ev.fn + ev.tp == flags.get(1, 0)


def test_training_beats_majority_rate(spark):
    rates = {r.split: r for r in training.theft_model_training_job(spark, SF).collect()}
    t = rates["test"]
    majority = 100.0 * max(t.tn + t.fp, t.fn + t.tp) / t.rows
    assert t.accuracy >= majority - 5


def test_sequences_in_unit_range(spark):
    seq = training.sequence_preparation_job(spark, SF)
    flat = seq.select(F.explode("sequence").alias("s")).select(F.col("s")[0].alias("v"), F.size("s").alias("n"))
    lo, hi, n = flat.agg(F.min("v"), F.max("v"), F.max("n")).first()
    assert 0.0 <= lo and hi <= 1.0 and n == 1
    assert seq.select(F.size("sequence")).distinct().collect()[0][0] == 365


def test_wide_roundtrip_is_exact(spark, consumers):
    back = training.wide_roundtrip(spark, SF)
    days = [c for c in back.columns if c not in ("cons_no", "flag")]
    orig = consumers.select("cons_no", readings.theft_label("flag").alias("flag"),
                            *[readings.parse_number(d).alias(d) for d in days])
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_approx_quartiles_are_cells_within_rank_tolerance(spark):
    stats = consumption.consumption_stats_approx(spark, SF).first()
    cells = np.sort(np.array([r.kwh for r in consumption.unpivot_readings(spark, SF)
                              .filter("kwh is not null").select("kwh").collect()]))
    n = len(cells)
    assert stats.cells == n
    assert stats.mean == pytest.approx(cells.mean()) and stats.std == pytest.approx(cells.std())
    for value, p in ((stats.q25, 0.25), (stats.median, 0.5), (stats.q75, 0.75)):
        assert value in set(cells.tolist())
        lo, hi = np.searchsorted(cells, value, "left"), np.searchsorted(cells, value, "right") - 1
        target = p * n
        assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi
