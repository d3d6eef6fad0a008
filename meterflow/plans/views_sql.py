"""Oracle SQL (DuckDB dialect) for the screen and billing queries, used as test oracles."""

ALERT_FEED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, alert_id DESC) AS INTEGER) AS position, alert_id,
       coalesce(meter_id, 'Unknown') AS meter_id,
       CASE lower(status) WHEN 'theft' THEN 'Theft Detected' WHEN 'fault' THEN 'Fault Detected'
            ELSE 'Normal' END AS label,
       coalesce(type, 'Warning') AS type, coalesce(description, 'No details provided') AS description,
       coalesce(location, address, 'Address not found') AS place,
       coalesce(is_read, false) AS is_read, ts
FROM alerts WHERE ts IS NOT NULL
"""

ALERT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE is_read = false) AS unread,
       count(*) FILTER (WHERE status = 'Theft') AS theft,
       count(*) FILTER (WHERE status = 'Fault') AS fault
FROM alerts
"""

METER_LOG_HISTORY_SQL = """
WITH l AS (SELECT *, coalesce(status, 'Normal') AS shown FROM meter_logs WHERE ts IS NOT NULL)
SELECT meter_id,
       CAST(row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, log_id DESC) AS INTEGER)
         AS position,
       log_id, ts, strftime(ts, '%-d %b, %-I:%M %p') AS time_text, shown AS status,
       coalesce(title, 'Incident') AS title, description,
       coalesce(is_critical, false) AS is_critical,
       CASE WHEN ml_confidence > 0 AND shown <> 'Normal' THEN ml_confidence END AS confidence
FROM l
"""

METER_LOG_STATS_SQL = """
WITH per AS (
  SELECT meter_id, count(*) AS events,
         sum(coalesce(CASE WHEN regexp_full_match(trim(load_value),
                                 '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                           THEN CAST(trim(load_value) AS DECIMAL(24,6)) END, 0)) AS load,
         count(*) FILTER (WHERE status = 'Theft') AS theft_count
  FROM meter_logs GROUP BY meter_id
),
meters AS (SELECT meter_id FROM meter_state UNION SELECT meter_id FROM per)
SELECT m.meter_id, coalesce(p.events, 0) AS events,
       coalesce(CAST(p.load AS DOUBLE) / p.events, 0.0) AS avg_load,
       coalesce(p.theft_count, 0) AS theft_count,
       CASE WHEN coalesce(p.events, 0) > 0 THEN 'Active' ELSE 'Offline' END AS state
FROM meters m LEFT JOIN per p USING (meter_id)
"""

PENDING_FAULTS_SQL = """
SELECT fault_id, meter_id, ts, coalesce(replace(type, '_', ' '), '—') AS type_text,
       coalesce(description, '—') AS description
FROM fault_tickets WHERE status = 'Pending'
"""

_VISIBLE_RESOLVED = """
WITH v AS (
  SELECT * FROM fault_tickets
  WHERE status = 'Resolved'
    AND meter_id NOT IN (SELECT meter_id FROM fault_archive WHERE archived = true)
)
"""

RESOLVED_FAULT_GROUPS_SQL = _VISIBLE_RESOLVED + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id
                               ORDER BY resolved_at DESC NULLS LAST, fault_id DESC) AS rn,
         count(*) OVER (PARTITION BY meter_id) AS resolved_count
  FROM v
)
SELECT CAST(row_number() OVER (ORDER BY resolved_at DESC NULLS LAST, meter_id) AS INTEGER)
         AS position,
       meter_id, resolved_count, type AS latest_type, resolved_at AS latest_resolved_at
FROM ranked WHERE rn = 1
"""

RESOLVED_FAULT_HISTORY_SQL = _VISIBLE_RESOLVED + """
SELECT meter_id,
       CAST(row_number() OVER (PARTITION BY meter_id
                               ORDER BY resolved_at DESC NULLS LAST, fault_id DESC) AS INTEGER)
         AS position,
       fault_id, type, ts, resolved_at, resolved_by
FROM v
"""

METER_ACTION_STATE_SQL = """
WITH per AS (
  SELECT meter_id, bool_or(status = 'Pending') AS pending FROM fault_tickets GROUP BY meter_id
),
unacked AS (
  SELECT meter_id, fault_id,
         row_number() OVER (PARTITION BY meter_id
                            ORDER BY resolved_at DESC NULLS LAST, fault_id DESC) AS rn
  FROM fault_tickets WHERE status = 'Resolved' AND consumer_ack IS NOT TRUE
),
j AS (
  SELECT s.meter_id, coalesce(s.load_kw, 0.0) AS load_kw, p.pending, u.fault_id AS resolved_id
  FROM meter_state s LEFT JOIN per p USING (meter_id)
  LEFT JOIN (SELECT * FROM unacked WHERE rn = 1) u USING (meter_id)
),
a AS (
  SELECT *, CASE WHEN pending THEN 'PROCESSING' WHEN resolved_id IS NOT NULL THEN 'RESOLVED'
                 WHEN load_kw = 0 THEN 'NO_LOAD' WHEN load_kw > 5.0 THEN 'HIGH_LOAD'
                 ELSE 'REPORT' END AS action
  FROM j
)
SELECT meter_id, action, CASE WHEN action = 'RESOLVED' THEN resolved_id END AS fault_id, load_kw
FROM a
"""

USAGE_STATEMENTS_SQL = """
SELECT period_id, meter_id,
       CAST(row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, period_id DESC) AS INTEGER)
         AS position,
       ts, coalesce(label, month, '—') AS title, coalesce(units, 0.0) AS units,
       coalesce(CAST(trunc(amount) AS BIGINT), 0) AS amount_shown, coalesce(is_paid, false) AS paid,
       coalesce(theft_risk = 'High', false) AS high_risk, coalesce(confidence, 0) AS confidence
FROM usage_history WHERE ts IS NOT NULL
"""

USAGE_TREND_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, period_id DESC) AS rn
  FROM usage_history WHERE ts IS NOT NULL
),
top AS (SELECT *, count(*) OVER (PARTITION BY meter_id) AS k FROM r WHERE rn <= 3)
SELECT meter_id, CAST(k - rn + 1 AS INTEGER) AS bar_index, period_id, units,
       least(greatest(coalesce(units, 0.0) / 500.0, 0.1), 1.0) AS bar,
       coalesce(theft_risk = 'High', false) AS high_risk
FROM top
"""

USER_PROFILES_SQL = """
SELECT u.uid, coalesce(u.role, 'consumer') AS role, u.meter_id,
       CASE WHEN coalesce(u.role, 'consumer') = 'admin' THEN coalesce(u.admin_id, 'ADMIN-001') END
         AS admin_id,
       CASE WHEN coalesce(u.role, 'consumer') <> 'admin' THEN coalesce(s.area, '—') END AS area,
       CASE WHEN coalesce(u.role, 'consumer') <> 'admin' THEN coalesce(s.city, '—') END AS city
FROM app_users u LEFT JOIN meter_state s ON u.meter_id = s.meter_id
"""

_READS = """
WITH d AS (
  SELECT meter_id, read_at, register_kwh, min(read_id) AS read_id
  FROM register_reads GROUP BY meter_id, read_at, register_kwh
),
p AS (
  SELECT *, lag(register_kwh) OVER (PARTITION BY meter_id ORDER BY read_at, read_id) AS previous_kwh,
         lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at, read_id) AS previous_read_at
  FROM d WHERE register_kwh IS NOT NULL
)
"""

REJECTED_BILLS_SQL = _READS + """
SELECT read_id, meter_id, read_at, register_kwh, CAST(NULL AS DECIMAL(18,4)) AS previous_kwh,
       'missing' AS reason
FROM d WHERE register_kwh IS NULL
UNION ALL
SELECT read_id, meter_id, read_at, register_kwh, previous_kwh, 'decreasing'
FROM p WHERE register_kwh < previous_kwh
"""

FLEET_BILLING_SQL = _READS + """
, b AS (
  SELECT read_id, meter_id, previous_read_at, read_at, previous_kwh, register_kwh AS current_kwh,
         CAST(register_kwh - previous_kwh AS DECIMAL(18,4)) AS units
  FROM p WHERE previous_kwh IS NOT NULL AND register_kwh >= previous_kwh
),
e AS (SELECT *, CAST(round(units * 50, 2) AS DECIMAL(18,2)) AS energy FROM b),
t AS (
  SELECT *, CAST(CAST(sign(energy) * ((abs(CAST(energy * 100 AS HUGEINT)) * 34 + 100) // 200)
                      AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS tax
  FROM e
)
SELECT *, CAST(150.00 AS DECIMAL(18,2)) AS fixed_charge,
       CAST(energy + tax + 150.00 AS DECIMAL(18,2)) AS total
FROM t
"""

FAULT_TICKET_REFRESH_SQL = """
WITH r AS (SELECT request_id, trim(meter_id) AS meter_id, issue, ts FROM fault_requests
           WHERE trim(meter_id) <> ''),
first_r AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, request_id) AS rn FROM r
),
opened AS (
  SELECT request_id AS fault_id, meter_id, ts, 'Pending' AS status,
         CASE WHEN contains(issue, 'HIGH LOAD') THEN 'HIGH_LOAD'
              WHEN contains(issue, 'NO LOAD') THEN 'NO_LOAD' ELSE 'POWER_FAULT' END AS type,
         issue AS description, CAST(NULL AS TIMESTAMP) AS resolved_at,
         CAST(NULL AS VARCHAR) AS resolved_by, CAST(NULL AS BOOLEAN) AS consumer_ack
  FROM first_r
  WHERE rn = 1 AND meter_id NOT IN (SELECT meter_id FROM fault_tickets WHERE status = 'Pending')
)
SELECT fault_id, meter_id, ts, status, type, description, resolved_at, resolved_by, consumer_ack
FROM fault_tickets
UNION ALL
SELECT * FROM opened
"""
