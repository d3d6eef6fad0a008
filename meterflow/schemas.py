"""Declared schemas of the source tables.

Sources are always read with these schemas instead of inferring them, so a file
whose columns drift fails loudly at the scan. Timestamps are naive local clock
times (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, I, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(),
                     T.IntegerType(), T.TimestampNTZType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


METER_READINGS = _struct(("reading_id", L), ("meter_id", S), ("ts", TS), ("status", S),
                         ("current_load", S), ("lat", D), ("lng", D))

METER_ZONES = _struct(("prefix", S), ("city", S), ("area", S), ("lat_min", D),
                      ("lat_max", D), ("lng_min", D), ("lng_max", D))

METER_STATE = _struct(("meter_id", S), ("load_kw", D), ("units", D), ("bill_est", L),
                      ("status", S), ("area", S), ("city", S), ("lat", D), ("lng", D),
                      ("ts", TS))

METER_LOGS = _struct(("log_id", L), ("meter_id", S), ("load_value", S), ("status", S),
                     ("title", S), ("description", S), ("is_critical", B), ("ts", TS),
                     ("ml_confidence", I))

ALERTS = _struct(("alert_id", L), ("meter_id", S), ("status", S), ("type", S), ("title", S),
                 ("description", S), ("address", S), ("location", S), ("is_read", B),
                 ("lat", D), ("lng", D), ("ts", TS))

FAULT_TICKETS = _struct(("fault_id", L), ("meter_id", S), ("ts", TS), ("status", S),
                        ("type", S), ("description", S), ("resolved_at", TS),
                        ("resolved_by", S), ("consumer_ack", B))

FAULT_REQUESTS = _struct(("request_id", L), ("meter_id", S), ("issue", S), ("ts", TS))

FAULT_ARCHIVE = _struct(("meter_id", S), ("archived", B), ("archived_at", TS))

USAGE_HISTORY = _struct(("period_id", L), ("meter_id", S), ("ts", TS), ("month", S),
                        ("label", S), ("units", D), ("amount", D), ("is_paid", B),
                        ("theft_risk", S), ("confidence", I))

APP_USERS = _struct(("uid", S), ("role", S), ("meter_id", S), ("admin_id", S))

REGISTER_READS = _struct(("read_id", L), ("meter_id", S), ("read_at", TS),
                         ("register_kwh", T.DecimalType(18, 4)))

LIVE_CHANGES = _struct(("change_id", L), ("ts", TS), ("kind", S), ("alert_id", L),
                       ("fault_id", L), ("request_id", L), ("meter_id", S))

TABLES: dict[str, T.StructType] = {
    "meter_readings": METER_READINGS,
    "meter_zones": METER_ZONES,
    "meter_state": METER_STATE,
    "meter_logs": METER_LOGS,
    "alerts": ALERTS,
    "fault_tickets": FAULT_TICKETS,
    "fault_requests": FAULT_REQUESTS,
    "fault_archive": FAULT_ARCHIVE,
    "usage_history": USAGE_HISTORY,
    "app_users": APP_USERS,
    "register_reads": REGISTER_READS,
    "live_changes": LIVE_CHANGES,
}

# Columns of the wide consumption export that are not days.
CONSUMER_ID = "cons_no"
LABEL = "flag"
VARIANT = "theft_type"
METADATA_COLUMNS = (CONSUMER_ID, LABEL, VARIANT)
