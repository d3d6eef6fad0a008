"""Small hand-made cases for the rules behind each operator.

Every row built in this module (meters, readings, tickets, alerts, documents) is made
up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from meterflow.functions.text import load_value, parse_number, theft_label
from meterflow.operators import (alerts, anomaly, billing, consumer, faults, features, kpis,
                                  profiling, readings)
from meterflow.schemas import (ALERTS, FAULT_ARCHIVE, FAULT_REQUESTS, FAULT_TICKETS, METER_LOGS,
                               METER_READINGS, METER_STATE, REGISTER_READS,
                               USAGE_HISTORY)
from meterflow.sources.consumption import distinct_consumers, distinct_labels

T0 = dt.datetime(2026, 1, 5, 15, 7)


def wide(spark, rows, days=("d0", "d1", "d2", "d3")):
    cols = ", ".join(["cons_no string", "flag string"] + [f"{d} string" for d in days])
    return spark.createDataFrame(rows, cols)


def test_number_text_rules(spark):
    vals = [" 1.5 ", "2", "1e3", ".5", "5.", "-3", "1,5", "NaN", "Infinity", "1.5d", "", " ", None, "n/a"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [1.5, 2.0, 1000.0, 0.5, 5.0, -3.0] + [None] * 8


def test_label_rules(spark):
    vals = ["0", "1", "1.0", " 1", "0.5", "0.51", "1.5", "Theft", "theft", "Normal", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(theft_label("v")).collect()] == [0, 1, 1, 1, 0, 1, 0, 1, 0, 0, 0]


def test_conflicting_consumers_are_dropped(spark):
    raw = wide(spark, [("a", "0", "1", "2", None, "3"), ("a", "0", "1", "2", None, "3"),
                       ("b", "0", "1", "2", "3", "4"), ("b", "0", "9", "2", "3", "4"),
                       ("c", "1", None, None, None, None)])
    assert sorted(r[0] for r in distinct_consumers(raw).collect()) == ["a", "c"]


def test_consumer_statistics_gap_is_not_zero(spark):
    df = wide(spark, [("a", "0", "0", "2", None, "4"), ("z", "1", None, "junk", None, "")])
    got = {r["cons_no"]: r for r in features.consumer_features(df).collect()}
    a = got["a"]
    assert (a.mean_kwh, a.peak_kwh, a.min_kwh, a.range_kwh, a.zero_days, a.missing_days) == (2, 4, 0, 4, 1, 1)
    assert a.std_kwh == pytest.approx(1.6329931618554521)
    z = got["z"]
    assert (z.mean_kwh, z.std_kwh, z.zero_days, z.missing_days) == (None, None, 0, 4)


def _means(spark, values):
    return spark.createDataFrame([(f"c{i:02d}", 0, float(v)) for i, v in enumerate(values)],
                                 "cons_no string, flag int, mean_kwh double")


def test_zscores_and_flags(spark):
    s = anomaly.consumer_zscores(_means(spark, [1] * 9 + [11]))
    z = sorted(r["z"] for r in s.collect())
    assert z[0] == pytest.approx(-1 / 3) and z[-1] == pytest.approx(3.0)
    summ = anomaly.anomaly_summary(s).first()
    assert (summ.high, summ.low, summ.anomalies) == (1, 0, 1)


def test_low_outlier_flagged_but_ranks_last(spark):
    s = anomaly.consumer_zscores(_means(spark, [11] * 9 + [1]))
    top = anomaly.top_suspects(s).collect()
    assert top[-1]["z"] == pytest.approx(-3.0) and top[-1]["verdict"] == "Anomaly Detected"
    assert anomaly.anomaly_summary(s).first().low == 1
    assert anomaly.top_suspects(s, rank_by="abs").first()["z"] == pytest.approx(-3.0)


def test_exact_two_is_not_flagged_and_constant_means(spark):
    s = anomaly.consumer_zscores(_means(spark, [0, 0, 0, 0, 5]))
    assert max(r["z"] for r in s.collect()) == pytest.approx(2.0)
    assert anomaly.anomaly_summary(s).first().anomalies == 0
    flat = anomaly.consumer_zscores(_means(spark, [3, 3, 3]))
    assert {r["z"] for r in flat.collect()} == {0.0}


def test_precision_divides_by_ten(spark):
    top = spark.createDataFrame([("a", 1), ("b", 0), ("c", 1)], "cons_no string, flag int")
    r = anomaly.suspect_precision(top).first()
    assert (r.top_n, r.listed, r.hits, r.precision) == (10, 3, 2, 0.2)


def test_class_distribution_absent_class(spark):
    labels = spark.createDataFrame([("a", 0), ("b", 0)], "cons_no string, flag int")
    rows = {r.flag: r for r in profiling.class_distribution(labels).collect()}
    assert rows[1].consumers == 0 and rows[1].percent == 0.0 and rows[0].percent == 100.0
    assert rows[0].imbalanced and rows[1].imbalanced


def _reads(spark, rows):
    return spark.createDataFrame(rows, REGISTER_READS)


def test_bill_worked_example_and_rejects(spark):
    t = lambda d: dt.datetime(2026, 1, d)
    reads = _reads(spark, [
        (1, "m1", t(1), Decimal("1200")), (2, "m1", t(2), Decimal("1350")),
        (3, "m2", t(1), Decimal("100")), (4, "m2", t(2), Decimal("100")), (5, "m2", t(3), Decimal("99")),
        (6, "m2", t(4), None), (7, "m2", t(5), Decimal("120")), (8, "m2", t(5), Decimal("120"))])
    bills = {r.read_id: r for r in billing.itemized_bills(billing.paired_reads(reads)).collect()}
    b = bills[2]
    assert (b.units, b.energy, b.tax, b.fixed_charge, b.total) == (
        Decimal("150.0000"), Decimal("7500.00"), Decimal("1275.00"), Decimal("150.00"), Decimal("8925.00"))
    assert bills[4].total == Decimal("150.00")
    assert set(bills) == {2, 4, 7}
    rej = {r.read_id: r.reason for r in billing.rejected_bills(reads).collect()}
    assert rej == {5: "decreasing", 6: "missing"}


def _telemetry(spark, rows):
    return spark.createDataFrame(rows, METER_READINGS)


def test_efficiency_and_loss(spark):
    one_in_eight = _telemetry(spark, [(i, "m", T0, "Normal" if i == 0 else "Fault", "1", None, None)
                                      for i in range(8)])
    assert kpis.grid_kpis(one_in_eight).first().efficiency == 13
    empty = _telemetry(spark, [])
    e = kpis.grid_kpis(empty).first()
    assert (e.total, e.efficiency, e.loss) == (0, 0, 0)
    two = _telemetry(spark, [(1, "m", T0, "Theft", "1", None, None), (2, "m", T0, "Theft", "2", None, None)])
    assert kpis.grid_kpis(two).first().loss == 5040
    six = kpis.grid_kpis(_telemetry(spark, [(1, "m", T0, "Theft", "6", None, None)])).first()
    assert (six.loss, six.loss_abs, six.leakage) == (-720, 720, False)


def test_log_stats_average_over_all_events(spark):
    logs = spark.createDataFrame([(i, "m1", v, "Normal", None, None, None, T0, None)
                                  for i, v in enumerate(["4", None, "junk", "2"])], METER_LOGS)
    state = spark.createDataFrame([("m9", None, None, None, None, None, None, None, None, None)], METER_STATE)
    got = {r.meter_id: r for r in alerts.meter_log_stats(logs, state).collect()}
    assert (got["m1"].events, got["m1"].avg_load, got["m1"].state) == (4, 1.5, "Active")
    assert (got["m9"].events, got["m9"].avg_load, got["m9"].state) == (0, 0.0, "Offline")


def _tickets(spark, rows):
    return spark.createDataFrame(rows, FAULT_TICKETS)


def test_submit_opens_one_ticket_per_meter(spark):
    tickets = _tickets(spark, [(10, "m2", T0, "Pending", "NO_LOAD", "x", None, None, None)])
    req = spark.createDataFrame([(1, " m1", "HIGH LOAD now", T0), (2, "m1", "no load", T0 + dt.timedelta(seconds=5)),
                                 (3, "m2", "POWER FAULT", T0), (4, "  ", "x", T0), (5, None, "x", T0)],
                                FAULT_REQUESTS)
    snap, rejected, absorbed = faults.submit_faults(tickets, req)
    new = [r for r in snap.collect() if r.fault_id != 10]
    assert [(r.fault_id, r.meter_id, r.type, r.status) for r in new] == [(1, "m1", "HIGH_LOAD", "Pending")]
    assert sorted(r.request_id for r in rejected.collect()) == [4, 5]
    assert {(r.request_id, r.absorbed_by) for r in absorbed.collect()} == {(2, 1), (3, 10)}


def test_archive_hides_later_tickets(spark):
    tickets = _tickets(spark, [(1, "m1", T0, "Resolved", "NO_LOAD", None, T0 + dt.timedelta(days=9), "Admin", None),
                               (2, "m2", T0, "Resolved", "HIGH_LOAD", None, None, None, None)])
    archive = spark.createDataFrame([("m1", True, T0), ("m2", None, None)], FAULT_ARCHIVE)
    assert [r.meter_id for r in faults.resolved_fault_groups(tickets, archive).collect()] == ["m2"]


def test_action_state_order(spark):
    state = spark.createDataFrame([(m, load, None, None, None, None, None, None, None, None)
                                   for m, load in [("p", 0.0), ("r", 1.0), ("a", 1.0), ("n", None),
                                                   ("e", 5.0), ("h", 5.001)]], METER_STATE)
    tickets = _tickets(spark, [(1, "p", T0, "Pending", None, None, None, None, None),
                               (2, "r", T0, "Resolved", None, None, T0, "Admin", None),
                               (3, "r", T0, "Resolved", None, None, None, "Admin", False),
                               (4, "a", T0, "Resolved", None, None, T0, "Admin", True)])
    got = {r.meter_id: (r.action, r.fault_id) for r in faults.meter_action_state(state, tickets).collect()}
    assert got == {"p": ("PROCESSING", None), "r": ("RESOLVED", 2), "a": ("REPORT", None),
                   "n": ("NO_LOAD", None), "e": ("REPORT", None), "h": ("HIGH_LOAD", None)}


def test_resolve_and_acknowledge_are_idempotent(spark):
    tickets = _tickets(spark, [(1, "m", T0, "Pending", None, None, None, None, None),
                               (2, "m", T0, "Resolved", None, None, T0, None, None),
                               (3, "m", T0, "pending", None, None, None, None, None)])
    req = spark.createDataFrame([(1, T0 + dt.timedelta(hours=2)), (1, T0 + dt.timedelta(hours=1)),
                                 (3, T0), (99, T0)], "fault_id bigint, resolved_at timestamp_ntz")
    once = faults.resolve_faults(tickets, req)
    twice = faults.resolve_faults(once, req)
    assert sorted(once.collect()) == sorted(twice.collect())
    r1 = {r.fault_id: r for r in once.collect()}
    assert (r1[1].status, r1[1].resolved_at, r1[1].resolved_by) == ("Resolved", T0 + dt.timedelta(hours=1), "Admin")
    assert r1[3].status == "pending"
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,)], "fault_id bigint")
    acked = {r.fault_id: r.consumer_ack for r in faults.acknowledge_faults(once, ids).collect()}
    assert acked == {1: True, 2: True, 3: None}


def test_usage_trend_bars(spark):
    rows = [(i, "m", T0 + dt.timedelta(days=30 * i), None, None, u, None, None, "High" if i == 3 else "Low", None)
            for i, u in enumerate([900.0, 20.0, 250.0, 600.0])]
    out = sorted(consumer.usage_trend(spark.createDataFrame(rows, USAGE_HISTORY)).collect(), key=lambda r: r.bar_index)
    assert [(r.bar_index, r.bar, r.high_risk) for r in out] == [(1, 0.1, False), (2, 0.5, False), (3, 1.0, True)]


def test_meter_cards_defaults(spark):
    state = spark.createDataFrame([("m1", None, None, None, None, None, "Pune", None, None, T0)], METER_STATE)
    typed = spark.createDataFrame([(" m1 ",), ("m1",), ("",), (None,), ("zz",)], "meter_id string")
    got = {r.meter_id: r for r in consumer.meter_cards(state, typed).collect()}
    assert set(got) == {"m1", "zz"}
    m = got["m1"]
    assert (m.found, m.load_kw, m.bill_est, m.status, m.area, m.city, m.updated_text) == (
        True, 0.0, 0, "Normal", "—", "Pune", "5/1/2026 | 3:07 PM")
    assert got["zz"].found is False and got["zz"].status is None


def test_alert_feed_defaults_and_counts(spark):
    rows = [(1, None, "theft", None, None, None, None, None, None, None, None, T0),
            (2, "m", "Fault ", "Critical", "t", "d", "", None, False, None, None, T0),
            (3, "m", "Theft", None, None, None, "addr", "pole", True, None, None, None)]
    a = spark.createDataFrame(rows, ALERTS)
    feed = {r.alert_id: r for r in alerts.alert_feed(a).collect()}
    assert set(feed) == {1, 2}
    assert (feed[2].position, feed[1].position) == (1, 2)
    assert (feed[1].meter_id, feed[1].label, feed[1].place, feed[1].is_read) == (
        "Unknown", "Theft Detected", "Address not found", False)
    assert (feed[2].label, feed[2].place, feed[2].type) == ("Normal", "", "Critical")
    c = alerts.alert_counts(a).first()
    assert (c.unread, c.theft, c.fault) == (1, 1, 0)
    ids = spark.createDataFrame([(1,), (1,), (42,)], "alert_id bigint")
    once = alerts.mark_alerts_read(a, ids)
    assert sorted(once.collect()) == sorted(alerts.mark_alerts_read(once, ids).collect())
    assert {r.alert_id: r.is_read for r in once.collect()} == {1: True, 2: False, 3: True}


def test_load_value_is_exact(spark):
    df = spark.createDataFrame([("0.18",), (" 12,5",), (None,), ("1e1",)], "v string")
    assert [r[0] for r in df.select(load_value("v")).collect()] == [
        Decimal("0.18"), Decimal(0), Decimal(0), Decimal(10)]


def test_unpivot_keeps_every_cell(spark):
    df = wide(spark, [("a", "Theft", "1", None, "x", " 2 ")])
    rows = readings.unpivot_readings(df).orderBy("day_idx").collect()
    assert [(r.day_idx, r.day, r.kwh, r.flag) for r in rows] == [
        (0, "d0", 1.0, 1), (1, "d1", None, 1), (2, "d2", None, 1), (3, "d3", 2.0, 1)]
    assert [(r.day_idx, r.raw) for r in readings.junk_cells(df).collect()] == [(2, "x")]


def test_zero_filled_view(spark):
    df = wide(spark, [("a", "1", " 2 ", None, "15d", "1e1")], days=("d0", "d1", "d2", "d3"))
    r = readings.zero_filled(df).first()
    assert (r.flag, r.d0, r.d1, r.d2, r.d3) == (1, 2.0, 0.0, 0.0, 10.0)


def test_json_telemetry_documents(spark, tmp_path):
    from meterflow.plans.telemetry import typed_readings
    from meterflow.sources.telemetry import read_readings_json
    p = tmp_path / "r.json"
    # Two made-up reading documents, one with a junk load and no status.
    p.write_text('{"reading_id": 1, "meter_id": " m1", "ts": "2026-01-05T15:07:00", "current_load": "n/a"}\n'
                 '{"reading_id": 2, "meter_id": "m2", "ts": "2026-01-05T15:08:00.500000", "status": "Theft", '
                 '"current_load": "2.5", "lat": 1.0, "lng": 2.0}\n')
    rows = {r.reading_id: r for r in typed_readings(read_readings_json(spark, str(p))).collect()}
    assert (rows[1].meter_id, rows[1].status, rows[1].load_kw) == ("m1", "", Decimal("0.000"))
    assert (rows[2].status, rows[2].load_kw, rows[2].ts) == ("Theft", Decimal("2.500"),
                                                             dt.datetime(2026, 1, 5, 15, 8, 0, 500000))


def test_wide_csv_roundtrip_and_missing_file(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from meterflow.sources.consumption import read_wide_csv, write_wide_csv
    df = wide(spark, [("a", "Theft", "1.5", None, "", " 2 "), ("b", "0", None, None, None, None)])
    write_wide_csv(df, str(tmp_path / "out"))
    back = read_wide_csv(spark, str(tmp_path / "out"))
    assert back.columns == df.columns
    got = {r.cons_no: tuple(r) for r in back.collect()}
    # An empty text cell comes back as NULL: both are gaps.
    assert got["a"] == ("a", "Theft", "1.5", None, None, " 2 ")
    assert got["b"] == ("b", "0", None, None, None, None)
    with pytest.raises(AnalysisException):
        read_wide_csv(spark, str(tmp_path / "nothing_here"))


def test_previous_read_carries_across_months(spark):
    reads = _reads(spark, [
        (1, "m", dt.datetime(2025, 12, 28), Decimal("100")), (2, "m", dt.datetime(2026, 1, 3), Decimal("110")),
        (3, "m", dt.datetime(2026, 1, 29), Decimal("130")), (4, "m", dt.datetime(2026, 3, 28), Decimal("125")),
        (5, "m", dt.datetime(2026, 3, 30), Decimal("140")), (6, "n", dt.datetime(2026, 3, 1), Decimal("5"))])
    pairs = {r.read_id: (r.previous_register_kwh, r.previous_read_at) for r in billing.paired_reads(reads).collect()}
    assert pairs[1] == (None, None) and pairs[6] == (None, None)
    assert pairs[2] == (Decimal("100.0000"), dt.datetime(2025, 12, 28))
    assert pairs[4] == (Decimal("130.0000"), dt.datetime(2026, 1, 29))
    assert pairs[5][0] == Decimal("125.0000")
    assert {r.read_id: r.reason for r in billing.rejected_bills(reads).collect()} == {4: "decreasing"}


def test_labels_tell_gaps_in_different_places_apart(spark):
    rows = [("a", "1", "5", None), ("a", "1", None, "5"), ("b", None, "5", ""), ("b", None, "5", ""), ("c", "0", "", "5"), ("c", "0", None, "5")]
    table = spark.createDataFrame(rows, "cons_no string, flag string, d0 string, d1 string")
    assert [tuple(r) for r in distinct_labels(table).collect()] == [("b", None)]
    assert [tuple(r)[:2] for r in distinct_consumers(table).collect()] == [("b", None)]
