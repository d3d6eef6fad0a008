"""Fault tickets: open, resolve, acknowledge, archive, and the operator and consumer views.

A ticket goes ``Pending`` then ``Resolved`` then acknowledged. Each change is
a table of requests applied to a snapshot; times come from the requests.
Statuses compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.sequential import newest_first

TICKET_COLUMNS = ("fault_id", "meter_id", "ts", "status", "type", "description",
                  "resolved_at", "resolved_by", "consumer_ack")
RESOLVER = "Admin"
HIGH_LOAD_KW = 5.0
DASH = "—"


def _latest_resolved_key() -> F.Column:
    """Order for 'latest resolve first, nulls last, then higher id first' as a max key."""
    return F.struct(F.col("resolved_at").isNotNull(), F.col("resolved_at"), F.col("fault_id"))


def fault_type(issue: F.Column) -> F.Column:
    """Ticket type from report text: HIGH LOAD, else NO LOAD, else a power fault (case counts)."""
    return (F.when(issue.contains("HIGH LOAD"), F.lit("HIGH_LOAD"))
            .when(issue.contains("NO LOAD"), F.lit("NO_LOAD")).otherwise(F.lit("POWER_FAULT")))


def submit_faults(tickets: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply consumer reports: ``(new_snapshot, rejected, absorbed)``.

    A report opens a ``Pending`` ticket when its meter has no pending ticket,
    neither stored nor opened by an earlier report (by ts, then request_id);
    otherwise the pending ticket absorbs it. Reports without a meter id are
    rejected. Per meter only the earliest report can open a ticket, so one
    partially aggregated group-by decides, whatever the number of reports.
    """
    r = requests.withColumn("meter_id", F.trim("meter_id"))
    blank = F.col("meter_id").isNull() | (F.col("meter_id") == "")
    rejected = r.filter(blank).select("request_id", "meter_id", "issue", "ts",
                                      F.lit("missing meter id").alias("reason"))
    valid = r.filter(~blank)
    pending = (tickets.filter(F.col("status") == "Pending").groupBy("meter_id")
               .agg(F.min_by("fault_id", F.struct("ts", "fault_id")).alias("_pending_id")))
    first = valid.groupBy("meter_id").agg(
        F.min_by(F.struct("request_id", "issue", "ts"), F.struct("ts", "request_id")).alias("_f"))
    opened = first.join(pending, "meter_id", "left_anti").select(
        F.col("_f.request_id").alias("fault_id"), "meter_id", F.col("_f.ts").alias("ts"),
        F.lit("Pending").alias("status"), fault_type(F.col("_f.issue")).alias("type"),
        F.col("_f.issue").alias("description"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"),
        F.lit(None).cast("boolean").alias("consumer_ack"))
    owners = pending.select("meter_id", F.col("_pending_id").alias("absorbed_by")).unionByName(
        opened.select("meter_id", F.col("fault_id").alias("absorbed_by")))
    absorbed = (valid.join(owners, "meter_id")
                .filter(F.col("request_id") != F.col("absorbed_by"))
                .select("request_id", "meter_id", "issue", "ts", "absorbed_by"))
    snapshot = tickets.select(*TICKET_COLUMNS).unionByName(opened.select(*TICKET_COLUMNS))
    return snapshot, rejected, absorbed


def resolve_faults(tickets: DataFrame, requests: DataFrame, resolver: str = RESOLVER) -> DataFrame:
    """Resolve listed pending tickets at the earliest listed time; everything else unchanged."""
    req = requests.groupBy("fault_id").agg(F.min("resolved_at").alias("_at"))
    hit = F.col("_at").isNotNull() & (F.col("status") == "Pending")
    j = tickets.join(req, "fault_id", "left")
    return j.select(
        "fault_id", "meter_id", "ts",
        F.when(hit, F.lit("Resolved")).otherwise(F.col("status")).alias("status"),
        "type", "description",
        F.when(hit, F.col("_at")).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(hit, F.lit(resolver)).otherwise(F.col("resolved_by")).alias("resolved_by"),
        "consumer_ack")


def acknowledge_faults(tickets: DataFrame, fault_ids: DataFrame) -> DataFrame:
    """Set ``consumer_ack`` on listed resolved tickets; everything else unchanged."""
    ids = fault_ids.select("fault_id").distinct().withColumn("_hit", F.lit(True))
    hit = F.col("_hit").isNotNull() & (F.col("status") == "Resolved")
    return (tickets.join(ids, "fault_id", "left")
            .withColumn("consumer_ack", F.when(hit, F.lit(True)).otherwise(F.col("consumer_ack")))
            .select(*TICKET_COLUMNS))


def _opening_reports(free_after: F.Column, reports: F.Column) -> F.Column:
    """Ids of the reports that open a ticket, from a meter's ``(ts, fault_id, resolved_ts)`` in order.

    A report opens one only after the ticket before it was resolved; ``free_after`` is when
    that holds for the stored tickets, and null means never.
    """
    start = F.struct(free_after.alias("free_after"), F.array().cast("array<bigint>").alias("opened"))
    return F.aggregate(reports, start, lambda at, r: F.when(
        r["ts"] > at["free_after"],
        F.struct(r["resolved_ts"].alias("free_after"),
                 F.array_append(at["opened"], r["fault_id"]).alias("opened"))).otherwise(at))["opened"]


def replay_changes(tickets: DataFrame, requests: DataFrame, changes: DataFrame,
                   resolver: str = RESOLVER) -> DataFrame:
    """The tickets after all consumer reports and ticket changes, applied in order of time.

    ``changes`` (``change_id, ts, kind, fault_id, request_id``) resolve or acknowledge a stored
    ticket by ``fault_id`` or else the one that report ``request_id`` opened. At equal times
    reports come first, then lower ids. The order of the rows has no influence. Meter ids are
    expected trimmed, null when blank; reports without one open nothing.
    """
    reports = requests.filter(F.col("meter_id").isNotNull()).select(
        F.col("request_id").alias("fault_id"), "meter_id", "ts", F.lit("Pending").alias("status"),
        fault_type(F.col("issue")).alias("type"), F.col("issue").alias("description"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"),
        F.lit(None).cast("boolean").alias("consumer_ack"), F.lit(True).alias("_reported"))
    every = tickets.select(*TICKET_COLUMNS, F.lit(False).alias("_reported")).unionByName(reports)
    key = ["_reported", "fault_id"]
    named = changes.filter(F.col("kind").isin("resolve", "acknowledge")).select(
        F.col("fault_id").isNull().alias("_reported"), F.coalesce("fault_id", "request_id").alias("fault_id"),
        "kind", F.struct("ts", "change_id").alias("_at"))
    done = (named.join(every.select(*key, F.col("ts").alias("_since")), key)
            .filter(~F.col("_reported") | (F.col("_at.ts") >= F.col("_since")))
            .groupBy(*key).agg(F.min(F.when(F.col("kind") == "resolve", F.col("_at"))).alias("_resolve"),
                               F.max(F.when(F.col("kind") == "acknowledge", F.col("_at"))).alias("_ack")))
    every = every.join(done, key, "left")

    pending, stored = F.col("status") == "Pending", ~F.col("_reported")
    left = F.bool_or(stored & pending & F.col("_resolve").isNull())
    last = F.max(F.when(stored & pending, F.col("_resolve.ts")))
    report = F.struct("ts", "fault_id", F.col("_resolve.ts").alias("resolved_ts"))
    per_meter = every.filter(F.col("meter_id").isNotNull()).groupBy("meter_id").agg(
        F.when(~F.coalesce(left, F.lit(False)), F.coalesce(last, F.lit("0001-01-01").cast("timestamp_ntz")))
        .alias("_free_after"),
        F.sort_array(F.collect_list(F.when(F.col("_reported"), report))).alias("_reports"))
    opened = per_meter.select(F.explode(_opening_reports(F.col("_free_after"), F.col("_reports")))
                              .alias("fault_id"), F.lit(True).alias("_reported"))
    kept = every.filter(stored).unionByName(every.join(opened, key, "left_semi"))

    resolves = pending & F.col("_resolve").isNotNull()
    acked = F.when(pending, F.col("_ack") > F.col("_resolve")).otherwise(
        (F.col("status") == "Resolved") & F.col("_ack").isNotNull())
    return kept.select(
        "fault_id", "meter_id", "ts",
        F.when(resolves, F.lit("Resolved")).otherwise(F.col("status")).alias("status"),
        "type", "description",
        F.when(resolves, F.col("_resolve.ts")).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(resolves, F.lit(resolver)).otherwise(F.col("resolved_by")).alias("resolved_by"),
        F.when(acked, F.lit(True)).otherwise(F.col("consumer_ack")).alias("consumer_ack"))


def archive_meters(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert one archive marker per listed meter at its latest listed time."""
    req = requests.groupBy("meter_id").agg(F.max("archived_at").alias("_at"),
                                           F.lit(True).alias("_hit"))
    j = archive.join(req, "meter_id", "full")
    hit = F.col("_hit").isNotNull()
    return j.select("meter_id",
                    F.when(hit, F.lit(True)).otherwise(F.col("archived")).alias("archived"),
                    F.when(hit, F.col("_at")).otherwise(F.col("archived_at")).alias("archived_at"))


def pending_faults(tickets: DataFrame) -> DataFrame:
    """Pending tickets with readable type names and dashes for missing fields."""
    return tickets.filter(F.col("status") == "Pending").select(
        "fault_id", "meter_id", "ts",
        F.coalesce(F.translate("type", "_", " "), F.lit(DASH)).alias("type_text"),
        F.coalesce("description", F.lit(DASH)).alias("description"))


def _visible_resolved(tickets: DataFrame, archive: DataFrame) -> DataFrame:
    hidden = archive.filter(F.col("archived") == F.lit(True)).select("meter_id")
    return (tickets.filter(F.col("status") == "Resolved")
            .join(hidden, "meter_id", "left_anti"))


def resolved_fault_groups(tickets: DataFrame, archive: DataFrame) -> DataFrame:
    """Per unarchived meter with resolved tickets: count, latest type and time, ranked."""
    per = _visible_resolved(tickets, archive).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("resolved_count"),
        F.max_by(F.struct("type", "resolved_at"), _latest_resolved_key()).alias("_l"))
    per = per.select("meter_id", F.col("resolved_count").cast("bigint"),
                     F.col("_l.type").alias("latest_type"),
                     F.col("_l.resolved_at").alias("latest_resolved_at"))
    ranked = newest_first(per, "latest_resolved_at", [F.asc("meter_id")])
    return ranked.select("position", "meter_id",
                         "resolved_count", "latest_type", "latest_resolved_at")


def resolved_fault_history(tickets: DataFrame, archive: DataFrame) -> DataFrame:
    """Each unarchived meter's resolved tickets, latest resolve first."""
    v = _visible_resolved(tickets, archive)
    ranked = newest_first(v, "resolved_at", [F.desc("fault_id")], ["meter_id"])
    return ranked.select("meter_id", "position",
                         "fault_id", "type", "ts", "resolved_at", "resolved_by")


def meter_action_state(meter_state: DataFrame, tickets: DataFrame,
                       high_load_kw: float = HIGH_LOAD_KW) -> DataFrame:
    """Which fault action each meter's consumer sees; first match wins.

    PROCESSING (a pending ticket), RESOLVED (a resolved ticket not yet
    acknowledged, with its id), NO_LOAD (load 0), HIGH_LOAD (above the
    threshold), else REPORT. Tickets are reduced per meter first.
    """
    unacked = (F.col("status") == "Resolved") & ~F.col("consumer_ack").eqNullSafe(F.lit(True))
    per = tickets.groupBy("meter_id").agg(
        F.bool_or(F.col("status") == "Pending").alias("_pending"),
        F.max_by(F.when(unacked, F.col("fault_id")),
                 F.when(unacked, _latest_resolved_key())).alias("_resolved_id"))
    j = meter_state.select("meter_id", "load_kw").join(per, "meter_id", "left")
    load = F.coalesce(F.col("load_kw"), F.lit(0.0))
    action = (F.when(F.col("_pending") == F.lit(True), F.lit("PROCESSING"))
              .when(F.col("_resolved_id").isNotNull(), F.lit("RESOLVED"))
              .when(load == 0, F.lit("NO_LOAD"))
              .when(load > high_load_kw, F.lit("HIGH_LOAD")).otherwise(F.lit("REPORT")))
    return j.select("meter_id", action.alias("action"),
                    F.when(action == "RESOLVED", F.col("_resolved_id")).alias("fault_id"),
                    load.alias("load_kw"))
