"""Live views over mutable tables, refreshed from a change stream.

Consumers' fault reports and the changes made in the app (alerts read, tickets
resolved or acknowledged, meters archived) arrive in any order, late or twice.
Each micro-batch adds its rows to a log and replays the tickets of the meters
it touches from the stored tickets and the whole log in order of time, so the
result doesn't depend on how the changes were split into files or batches. It
writes new snapshots as version ``v=<batch id>`` beside the old ones, and
the views over them: unread alerts, the pending queue, resolved groups, every
meter's action state, and a board with one row per meter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import load_number, trimmed_meter_id
from meterflow.operators import alerts, faults
from meterflow.schemas import FAULT_REQUESTS, LIVE_CHANGES
from meterflow.session import run_dir, table_path
from meterflow.sources.tables import read_table
from meterflow.sources.telemetry import distinct_readings, usable_readings
from meterflow.streaming.common import latest_version, previous_version, read_stream, run_available


def meter_loads(readings: DataFrame) -> DataFrame:
    """``meter_id, load_kw``: each meter's latest load from telemetry (by ts, reading_id)."""
    r = usable_readings(distinct_readings(readings, "reading_id", "meter_id", "ts", "current_load"))
    return r.groupBy("meter_id").agg(F.max_by(load_number("current_load"),
                                              F.struct("ts", "reading_id")).alias("load_kw"))


def _known_meter() -> Column:
    """The trimmed meter id, null when blank."""
    return F.nullif(trimmed_meter_id("meter_id"), F.lit(""))


def meter_board(alert_table: DataFrame, tickets: DataFrame, archive: DataFrame,
                actions: DataFrame) -> DataFrame:
    """Unread alerts, pending and resolved tickets and the action of every meter in ``actions``.

    An archived meter shows no resolved tickets.
    """
    counts = (alert_table.select("meter_id", "is_read")
              .unionByName(tickets.select("meter_id", "status"), allowMissingColumns=True)
              .groupBy("meter_id").agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread"),
                                       F.count_if(F.col("status") == "Pending").alias("pending"),
                                       F.count_if(F.col("status") == "Resolved").alias("resolved")))
    hidden = archive.filter("archived").select("meter_id", F.lit(0).cast("bigint").alias("_shown")).distinct()
    count = lambda *c: F.coalesce(*c, F.lit(0).cast("bigint"))
    return (actions.join(counts, "meter_id", "left").join(hidden, "meter_id", "left")
            .select("meter_id", count("unread").alias("unread"), count("pending").alias("pending"),
                    count("_shown", "resolved").alias("resolved"), "action"))


def action_state(alert_table: DataFrame, tickets: DataFrame, loads: DataFrame) -> DataFrame:
    """The action state of every meter with an alert, a ticket or a reading."""
    meters = (loads.unionByName(alert_table.select("meter_id"), allowMissingColumns=True)
              .unionByName(tickets.select("meter_id"), allowMissingColumns=True)
              .filter(F.col("meter_id").isNotNull())
              .groupBy("meter_id").agg(F.max("load_kw").alias("load_kw")))
    return faults.meter_action_state(meters, tickets)


def _write(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    df.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
    return df.sparkSession.read.parquet(f"{root}/v={batch_id}")


def _touched_meters(batch: DataFrame, tickets: DataFrame, reports: DataFrame) -> DataFrame:
    """Meters with a report in the batch or with a ticket that one of its changes names."""
    stored = tickets.join(batch.select("fault_id"), "fault_id", "left_semi")
    reported = reports.join(batch.select("request_id"), "request_id", "left_semi")
    return stored.select("meter_id").union(reported.select("meter_id")).filter(
        F.col("meter_id").isNotNull()).distinct()


def refresh_batch(batch: DataFrame, batch_id: int, out: str, initial: dict[str, DataFrame],
                  loads: DataFrame) -> None:
    """Log one batch of reports and changes, then write the snapshots and views after it."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{out}/log/batch_id={batch_id}")
    # A redelivered row is an exact copy, so the distinct rows hold each change once.
    log = spark.read.parquet(f"{out}/log").filter(F.col("batch_id") <= batch_id).drop("batch_id").distinct()
    batch = spark.read.parquet(f"{out}/log/batch_id={batch_id}")
    reports, changes = log.filter("is_report"), log.filter("not is_report")

    def current(name: str) -> DataFrame:
        prev = previous_version(spark, f"{out}/{name}", batch_id)
        return initial[name] if prev is None else spark.read.parquet(prev)

    read = batch.filter(~F.col("is_report") & (F.col("kind") == "read"))
    a = _write(alerts.mark_alerts_read(current("alerts"), read), f"{out}/alerts", batch_id)
    archived = changes.filter((F.col("kind") == "archive") & F.col("meter_id").isNotNull())
    ar = _write(faults.archive_meters(initial["archive"], archived.withColumnRenamed("ts", "archived_at")),
                f"{out}/archive", batch_id)
    meters = _touched_meters(batch, initial["tickets"], reports).persist()
    replayed = faults.replay_changes(initial["tickets"].join(meters, "meter_id", "left_semi"),
                                     reports.join(meters, "meter_id", "left_semi"), changes)
    t = _write(current("tickets").join(meters, "meter_id", "left_anti")
               .select(*faults.TICKET_COLUMNS).unionByName(replayed), f"{out}/tickets", batch_id)
    meters.unpersist()

    views = f"{out}/views"
    _write(a.filter(F.col("is_read") == F.lit(False)), f"{views}/unread_alerts", batch_id)
    _write(faults.pending_faults(t), f"{views}/pending", batch_id)
    _write(faults.resolved_fault_groups(t, ar), f"{views}/resolved_groups", batch_id)
    actions = _write(action_state(a, t, loads), f"{views}/actions", batch_id)
    _write(meter_board(a, t, ar, actions), f"{views}/meters", batch_id)


def live_views_refresh(spark: SparkSession, changes_path: str, requests_path: str,
                       alert_table: DataFrame, tickets: DataFrame, archive: DataFrame,
                       readings: DataFrame, out: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Consume the reports and changes that are there; return the board with one row per meter.

    The tables are the state before the stream. The latest snapshots and views are under
    ``out`` (``alerts``, ``tickets``, ``archive``, ``views/*``, each by version).
    """
    initial = {n: df.withColumn("meter_id", _known_meter())
               for n, df in (("alerts", alert_table), ("tickets", tickets), ("archive", archive))}
    meter_loads(readings).write.mode("overwrite").parquet(f"{out}/meter_loads")
    loads = spark.read.parquet(f"{out}/meter_loads")
    changes = read_stream(spark, changes_path, LIVE_CHANGES, max_files_per_trigger)
    reports = read_stream(spark, requests_path, FAULT_REQUESTS, max_files_per_trigger)
    stream = (changes.withColumn("is_report", F.lit(False))
              .unionByName(reports.withColumn("is_report", F.lit(True)), allowMissingColumns=True)
              .withColumn("meter_id", _known_meter()))
    run_available(stream, lambda df, bid: refresh_batch(df, bid, out, initial, loads),
                  f"{out}/checkpoint")
    latest = latest_version(spark, f"{out}/views/meters")
    if latest is None:
        a, t = initial["alerts"], initial["tickets"]
        return meter_board(a, t, initial["archive"], action_state(a, t, loads))
    return spark.read.parquet(latest)


def live_views_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board after all reports and changes of the data set."""
    table = lambda name: read_table(spark, data_dir, name)
    return live_views_refresh(
        spark, table_path(data_dir, "live_changes"), table_path(data_dir, "fault_requests"),
        table("alerts"), table("fault_tickets"), table("fault_archive"), table("meter_readings"),
        run_dir(spark, "live_views_refresh"))
