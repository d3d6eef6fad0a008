"""Streams equal the batch result over several files, a restart and redelivered copies."""

from __future__ import annotations

import re
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterflow.plans import telemetry
from meterflow.sources.tables import read_table
from meterflow.streaming import ingest, state
from tests.compare import assert_same_rows
from tests.conftest import data_root

SF = str(data_root() / "sf0.001")


def _split_source(spark, folder):
    """Readings split into three files by time, the last overlapping the first two."""
    r = read_table(spark, SF, "meter_readings")
    parts = [r.filter(F.col("ts") < "2026-02-01"), r.filter(F.col("ts") >= "2026-02-01"),
             r.filter(F.col("ts").isNull() | (F.col("reading_id") % 4 == 0))]
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/part*"


def test_ingest_restart_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="run-")
    src = _split_source(spark, f"{work}/src")
    zones = read_table(spark, SF, "meter_zones")
    # First run sees only the first file; the restart picks up the rest.
    ingest.telemetry_ingest(spark, f"{work}/src/part0", zones, f"{work}/out0")
    first = ingest.telemetry_ingest(spark, src.replace("part*", "part[0]"), zones, f"{work}/out")
    assert first.count() > 0
    final = ingest.telemetry_ingest(spark, src, zones, f"{work}/out")
    batch = telemetry.telemetry_typed(spark, SF)
    assert_same_rows(final, batch.columns, [tuple(r) for r in batch.collect()])
    logs = spark.read.parquet(f"{work}/out/logs")
    assert logs.count() == batch.count() and logs.select("log_id").distinct().count() == batch.count()


def test_meter_state_and_kpis_stream_equal_batch(spark):
    work = tempfile.mkdtemp(prefix="run-")
    src = _split_source(spark, f"{work}/src")
    ms = state.meter_state_stream(spark, src, read_table(spark, SF, "meter_state"),
                                  read_table(spark, SF, "meter_zones"), f"{work}/state")
    b = telemetry.meter_state_batch(spark, SF)
    assert_same_rows(ms, b.columns, [tuple(r) for r in b.collect()])
    k = state.grid_kpi_stream(spark, src, f"{work}/kpi")
    kb = telemetry.grid_kpis(spark, SF)
    assert_same_rows(k, kb.columns, [tuple(r) for r in kb.collect()])


def test_small_files_share_a_batch(spark):
    work = tempfile.mkdtemp(prefix="run-")
    rows = spark.range(400).selectExpr(
        "id AS reading_id", "concat('MTR-AAA-', id % 7) AS meter_id",
        "timestamp_ntz'2026-01-01 00:00:00' + make_dt_interval(id % 3) AS ts", "'Normal' AS status",
        "'1.5' AS current_load", "CAST(NULL AS DOUBLE) AS lat", "CAST(NULL AS DOUBLE) AS lng")
    rows.repartition(8).write.parquet(f"{work}/meter_readings.parquet")
    assert state.grid_kpi_stream_job(spark, work, f"{work}/out").first().total == 400
    assert [p.name for p in Path(f"{work}/out/counts").glob("v=*")] == ["v=0"]
    # The index of seen ids has one small file per date, not one from every task.
    assert len(list(Path(f"{work}/out/seen").rglob("*.parquet"))) == 3


def test_retried_batch_replaces_its_own_output(spark):
    from meterflow.operators import alerts
    work = tempfile.mkdtemp(prefix="run-")
    r = read_table(spark, SF, "meter_readings")
    zones = read_table(spark, SF, "meter_zones")
    messages = alerts.message_table(spark)
    first = r.filter(F.col("ts") < "2026-02-01")
    second = r.filter(F.col("ts").isNull() | (F.col("ts") >= "2026-02-01"))
    ingest.ingest_batch(first, 0, work, zones, messages)
    ingest.ingest_batch(second, 1, work, zones, messages)
    before = sorted(spark.read.parquet(f"{work}/readings").collect())
    # The same batch delivered again after a failure: same id, same input.
    ingest.ingest_batch(second, 1, work, zones, messages)
    after = sorted(spark.read.parquet(f"{work}/readings").collect())
    assert before == after
    assert spark.read.parquet(f"{work}/alerts").select("alert_id").distinct().count() == \
        spark.read.parquet(f"{work}/alerts").count()


def test_live_views_follow_changes(spark):
    import datetime as dt

    from meterflow.schemas import ALERTS, FAULT_ARCHIVE, FAULT_REQUESTS, FAULT_TICKETS, LIVE_CHANGES, METER_READINGS
    from meterflow.streaming.live_views import live_views_refresh

    t0 = dt.datetime(2026, 1, 5, 10, 0)
    hour = dt.timedelta(hours=1)
    # Made-up tables, reports and changes for the test.
    alerts = spark.createDataFrame([(1, "m1", "Theft", None, None, None, None, None, False, None, None, t0),
                                    (2, "m2", "Fault", None, None, None, None, None, False, None, None, t0)],
                                   ALERTS)
    tickets = spark.createDataFrame([(10, "m1", t0, "Pending", "NO_LOAD", None, None, None, None)],
                                    FAULT_TICKETS)
    archive = spark.createDataFrame([], FAULT_ARCHIVE)
    readings = spark.createDataFrame([(1, "m1", t0, "Normal", "2", None, None),
                                      (2, "m3", t0, "Normal", "0", None, None)], METER_READINGS)
    reports = [(100, " m2", "HIGH LOAD at night", t0 + hour), (101, "m2", "NO LOAD", t0 + 3 * hour),
               (102, "m1", "NO LOAD", t0 + hour)]
    changes = [(1, t0, "read", 1, None, None, None), (2, t0 + hour, "resolve", None, 10, None, None),
               (3, t0 + 2 * hour, "resolve", None, None, 100, None),
               (4, t0 + hour, "acknowledge", None, None, 100, None), (1, t0, "read", 1, None, None, None)]
    work = tempfile.mkdtemp(prefix="run-")
    # All in one batch, and file by file with the latest changes first.
    for name, parts in {"one": [changes], "many": [[c] for c in reversed(changes)]}.items():
        spark.createDataFrame(reports, FAULT_REQUESTS).coalesce(1).write.parquet(f"{work}/{name}/reports")
        for i, rows in enumerate(parts):
            spark.createDataFrame(rows, LIVE_CHANGES).coalesce(1).write.parquet(f"{work}/{name}/changes/{i}")
        board = live_views_refresh(spark, f"{work}/{name}/changes/*", f"{work}/{name}/reports", alerts, tickets,
                                   archive, readings, f"{work}/{name}/out", 1000 if name == "one" else 1)
        assert sorted(tuple(r) for r in board.collect()) == [
            ("m1", 0, 0, 1, "RESOLVED"), ("m2", 1, 1, 1, "PROCESSING"), ("m3", 0, 0, 0, "NO_LOAD")]
        last = max(int(p.name[2:]) for p in Path(f"{work}/{name}/out/tickets").glob("v=*"))
        assert last == len(parts) - 1
        final = spark.read.parquet(f"{work}/{name}/out/tickets/v={last}")
        assert {(r.fault_id, r.status, r.type) for r in final.collect()} == {
            (10, "Resolved", "NO_LOAD"), (100, "Resolved", "HIGH_LOAD"), (101, "Pending", "NO_LOAD")}


def _board_by_hand(spark, folder):
    """The board from applying every report and change one at a time."""
    rows = lambda name: read_table(spark, folder, name).collect()
    trim = lambda m: (m or "").strip(" ")
    alerts = {r.alert_id: [trim(r.meter_id), r.is_read] for r in rows("alerts")}
    tickets = {("stored", r.fault_id): [trim(r.meter_id), r.status, r.consumer_ack] for r in rows("fault_tickets")}
    archived = {trim(r.meter_id) for r in rows("fault_archive") if r.archived}
    events = [(r.ts, 0, r.request_id, r) for r in rows("fault_requests")]
    events += [(r.ts, 1, r.change_id, r) for r in set(rows("live_changes"))]
    for _, is_change, number, r in sorted(events, key=lambda e: e[:3]):
        if not is_change:
            meter = trim(r.meter_id)
            if meter and not any(t[:2] == [meter, "Pending"] for t in tickets.values()):
                tickets["reported", number] = [meter, "Pending", None]
            continue
        ticket = tickets.get(("reported", r.request_id) if r.fault_id is None else ("stored", r.fault_id))
        if r.kind == "read" and r.alert_id in alerts:
            alerts[r.alert_id][1] = True
        elif r.kind == "resolve" and ticket and ticket[1] == "Pending":
            ticket[1] = "Resolved"
        elif r.kind == "acknowledge" and ticket and ticket[1] == "Resolved":
            ticket[2] = True
        elif r.kind == "archive":
            archived.add(trim(r.meter_id))
    latest = {}
    for r in rows("meter_readings"):
        if r.ts is not None:
            latest[trim(r.meter_id)] = max(latest.get(trim(r.meter_id), (r.ts, -1, "")),
                                           (r.ts, r.reading_id, (r.current_load or "").strip(" ")))
    board = set()
    for meter in ({a[0] for a in alerts.values()} | {t[0] for t in tickets.values()} | set(latest)) - {""}:
        mine = [t for t in tickets.values() if t[0] == meter]
        pending, resolved = (sum(t[1] == s for t in mine) for s in ("Pending", "Resolved"))
        text = latest.get(meter, ("", 0, ""))[2]
        load = float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII) else 0
        action = ("PROCESSING" if pending else "RESOLVED" if any(t[1] == "Resolved" and not t[2] for t in mine)
                  else "NO_LOAD" if load == 0 else "HIGH_LOAD" if load > 5 else "REPORT")
        board.add((meter, sum(a == [meter, False] for a in alerts.values()), pending,
                   0 if meter in archived else resolved, action))
    return board


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_live_views_equal_changes_applied_one_at_a_time(spark, name):
    from meterflow.streaming.live_views import live_views_refresh_job

    folder = data_root() / name
    if not folder.is_dir():
        pytest.skip("no such data set")
    got = [tuple(r) for r in live_views_refresh_job(spark, str(folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == _board_by_hand(spark, str(folder))
