"""Incidents, fault checks, register comparison and zone load on readings made up for the test."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterflow.operators import crosschecks, hotspots, incidents, onset, reliability
from meterflow.plans import training
from meterflow.schemas import METER_READINGS, TABLES
from meterflow.sources.tables import read_table
from meterflow.streaming import zone_load
from tests.conftest import data_root

START = datetime(2026, 1, 1, 0, 30)


def readings_of(spark, rows):
    """Rows of reading_id, meter_id, minutes after the start, status and load."""
    return spark.createDataFrame([(i, m, None if at is None else START + timedelta(minutes=at), s, load, None, None)
                                  for i, m, at, s, load in rows], METER_READINGS)


@pytest.mark.parametrize("chunk", ["hour", "day", "month"])
def test_incidents_equal_a_walk_through_the_readings(spark, chunk):
    draw = random.Random(4)
    statuses = ["Theft"] * 5 + ["Fault"] * 3 + ["Normal", "theft", None]
    # One meter has most readings; many share a minute, and runs go on for hours.
    rows = [(i, "MTR-A-1" if i % 10 else f"MTR-B-{i % 40}", draw.randrange(0, 3000, 7),
             statuses[i // 60 % 11] if i % 9 else draw.choice(statuses), "1") for i in range(1500)]
    want = []
    for meter in {r[1] for r in rows}:
        mine = sorted((r[2], r[0], r[3]) for r in rows if r[1] == meter)
        open_run = None
        for at, i, status in mine:
            time = START + timedelta(minutes=at)
            if open_run and open_run[2] == status:
                open_run[4:7] = [time, None, open_run[6] + 1]
                continue
            if open_run:
                open_run[5] = time
            open_run = [i, meter, status, time, time, None, 1] if status in ("Theft", "Fault") else None
            if open_run:
                want.append(open_run)
    zones = spark.createDataFrame([("MTR-A", "North")], "prefix string, area string")
    got = incidents.meter_incidents(readings_of(spark, rows), zones, chunk).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted(map(tuple, want))
    assert {(r.meter_id[:5], r.area) for r in got} == {("MTR-A", "North"), ("MTR-B", None)}


def test_a_ticket_sees_the_last_reading_before_it(spark):
    readings = readings_of(spark, [
        (1, "m ", 0, "Normal", "9"), (2, "m", 5, "Fault", "0.0"), (3, "m", 5, None, "6,5"), (3, "m", 5, None, "6,5"),
        (4, "m", 3000, "Fault", "5.1"), (5, None, 1, "Fault", "1"), (6, "m", None, "Fault", "1")]).distinct()
    tickets = [(1, "m", 4, "HIGH_LOAD"), (2, " m", 5, "NO_LOAD"), (3, "m", 2999, "POWER_FAULT"), (4, "m", 3000, "POWER_FAULT"),
               (5, "m", -1, "NO_LOAD"), (6, "m", None, "NO_LOAD"), (7, "n", 9, "NO_LOAD"), (8, "m", 4, "other"), (9, "m", 9000, "HIGH_LOAD")]
    table = spark.createDataFrame([(i, m, None if at is None else START + timedelta(minutes=at), "Pending", kind, None, None, None, None)
                                   for i, m, at, kind in tickets], TABLES["fault_tickets"])
    got = {r.fault_id: (r.reading_id, r.load_kw, r.confirmed) for r in crosschecks.check_fault_reports(table, readings).collect()}
    assert got == {1: (1, 9.0, True), 2: (3, 0.0, True), 3: (3, 0.0, False), 4: (4, 5.1, True), 5: (None, None, None),
                   6: (None, None, None), 7: (None, None, None), 8: (1, 9.0, None), 9: (4, 5.1, True)}


def test_register_intervals_are_open_at_their_start(spark):
    readings = readings_of(spark, [(i, "m", at, "Normal", "3600") for i, at in enumerate([0, 10, 10, 70, 200, 5000])])
    reads = [(1, "m", 10, "5"), (2, "m", 10, "5"), (3, " m", 70, "20"), (4, "m", 80, None), (5, "m", 4000, "19"), (6, "n", 10, "1"),
             (7, "m", 4000, "30")]
    table = spark.createDataFrame([(i, m, START + timedelta(minutes=at), v and Decimal(v)) for i, m, at, v in reads],
                                  TABLES["register_reads"])
    got = {r.read_id: (r.register_units, r.readings, r.telemetry_kwh, r.gap)
           for r in crosschecks.compare_registers(table, readings).collect()}
    assert got == {3: (Decimal(15), 1, 7.0, -8.0), 5: (Decimal(-1), 1, 7.0, 8.0), 7: (Decimal(11), 0, 0.0, -11.0)}


def test_zone_load_survives_late_files_retries_and_restarts(spark, tmp_path):
    data = str(data_root() / "sf0.001")
    readings, zones = read_table(spark, data, "meter_readings"), read_table(spark, data, "meter_zones")
    parts = [readings.filter(F.col("ts") >= "2026-02-01"), readings.filter("reading_id % 3 = 0"), readings]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{tmp_path}/in/part{i}")
    whole = sorted(zone_load.load_curve(zone_load.hourly_sums(readings.distinct(), zones)).collect())
    # The first run sees one file, the next one goes on from its checkpoint.
    zone_load.zone_load_stream(spark, f"{tmp_path}/in/part[0]", zones, f"{tmp_path}/out")
    assert sorted(zone_load.zone_load_stream(spark, f"{tmp_path}/in/part*", zones, f"{tmp_path}/out").collect()) == whole
    for i in (0, 1, 1, 2, 2):
        zone_load.zone_load_batch(spark.read.parquet(f"{tmp_path}/in/part{i}"), i, f"{tmp_path}/again", zones)
    again = zone_load.latest_buckets(spark.read.parquet(f"{tmp_path}/again/buckets"))
    assert sorted(zone_load.load_curve(again).collect()) == whole


def test_copies_of_a_consumer_stay_on_one_side(spark, tmp_path):
    data = str(data_root() / "sf0.01")
    rates = training.theft_variant_detection_job(spark, data, f"{tmp_path}/out").collect()
    rows = spark.read.parquet(f"{tmp_path}/out/training_set")
    by_consumer = rows.groupBy("cons_no").agg(F.count_distinct("split").alias("sides"), F.count_distinct("theft_type").alias("copies"))
    assert by_consumer.select("sides", "copies").distinct().collect() == [(1, 4)]
    assert rows.filter("theft_type <> 'Normal' AND flag = 0").isEmpty()
    held_out = rows.filter("split = 'test'").groupBy("theft_type", "flag").count().collect()
    assert sorted((r.theft_type, r.flag, r.rows) for r in rates) == sorted(map(tuple, held_out))
    assert all(0 <= r.flagged <= r.rows and r.rate == 100 * r.flagged / r.rows for r in rates)


def test_hotspots_follow_chains_across_zones_and_the_date_line(spark):
    draw = random.Random(8)
    # A chain of meters 0.4 km apart, a crowd on one spot, scattered meters, and two on either side of the date line.
    spots = [(60 + i * 0.4 / 111.195, 20.0) for i in range(60)] + [(10.0, 10.0)] * 40
    spots += [(draw.uniform(0, 0.1), draw.uniform(0, 0.1)) for _ in range(400)] + [(5.0, 179.999), (5.0, -179.999), (89.9999, 0.0), (89.9999, 180.0)]
    rows = [(f"m{draw.randrange(10**9):09}-{i}", *spot) for i, spot in enumerate(spots)]
    near = lambda p, q: math.acos(min(1.0, sum(a * b for a, b in zip(p, q)))) * 6371 <= 0.5
    point = lambda lat, lng: (math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat))
    points = {m: point(math.radians(lat), math.radians(lng)) for m, lat, lng in rows}
    want, left = {}, set(points)
    while left:
        found, todo = set(), [left.pop()]
        while todo:
            found.add(m := todo.pop())
            todo += (more := {n for n in left if near(points[m], points[n])})
            left -= more
        want |= {m: (min(found), len(found)) for m in found}
    got = hotspots.hotspots(spark.createDataFrame(rows, "meter_id string, lat double, lng double"))
    assert {r.meter_id: (r.hotspot, r.meters) for r in got.collect()} == want
    assert hotspots.hotspots(spark.createDataFrame([], "meter_id string, lat double, lng double")).isEmpty()


def test_outage_hours_are_cut_at_month_ends_and_add_up(spark):
    day = 24 * 60
    readings = readings_of(spark, [
        (1, "MTR-A-1", 0, "Fault", "0"), (2, "MTR-A-1", 60, "Fault", "0"), (3, "MTR-A-1", 40 * day, "Normal", "1"),
        (4, "MTR-A-1", 41 * day, "Fault", "0"), (5, "MTR-A-2", 0, "fault", "1"), (6, "MTR-B-1", 0, "Fault", "0"), (7, "MTR-A-3", 31 * day - 60, "Fault", "0"),
        (8, "MTR-A-3", 31 * day - 30, None, "0")])
    zones = spark.createDataFrame([("MTR-A",)], "prefix string")
    got = {(r.month.month, r.meters): (r.outages, r.hours) for r in reliability.outage_reliability(readings, zones).collect()}
    # The third meter's outage ends as February begins.
    assert got == {(1, 3): (2, 31 * 24 - 0.5 + 0.5), (2, 3): (1, 9 * 24 + 0.5)}


def test_an_onset_needs_a_drop_and_enough_days(spark):
    days = [f"d{i}" for i in range(80)]
    steady, gone = ["4"] * 80, ["4"] * 45 + ["1"] * 35
    rows = {"steady": steady, "gone": gone, "risen": gone[::-1], "short": gone[:45] + ["1"] * 14 + [None] * 21, "empty": ["n/a"] * 80,
            "late": ["4"] * 60 + ["1"] * 20}
    table = spark.createDataFrame([(c, "0", *cells) for c, cells in rows.items()], ", ".join(f"{c} string" for c in ["cons_no", "flag", *days]))
    got = {r.cons_no: r for r in onset.theft_onsets(table).collect()}
    assert got["gone"].onset == "d45" and got["gone"].lost_kwh > 0 and got["gone"].before > got["gone"].after
    assert all(got[c][1:] == (None,) * 4 for c in ("short", "empty", "risen"))
    assert len(got) == len(rows)
    # Only a day's share of the fleet's use counts, so scaling a day changes no onset.
    scaled = onset.theft_onsets(table.withColumn("d3", F.expr("cast(try_cast(d3 as double) * 7 as string)"))).collect()
    assert {r.cons_no: r.onset for r in scaled} == {c: r.onset for c, r in got.items()}
