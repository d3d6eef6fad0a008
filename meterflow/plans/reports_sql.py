"""What the reports return, as DuckDB SQL over the source tables."""

from meterflow.plans.telemetry_sql import PREFIX, READINGS

_DELTA = """CAST(CAST(sign(CAST(load * 1000000 AS HUGEINT))
    * ((abs(CAST(load * 1000000 AS HUGEINT)) * 14 + 360000) // 720000) AS DECIMAL(18,0)) / 10000 AS DECIMAL(18,4))"""

METER_INCIDENTS_SQL = READINGS + f"""
, ordered AS (
  SELECT *, lead(ts) OVER w AS next_ts,
         row_number() OVER w - row_number() OVER (PARTITION BY meter_id, status ORDER BY ts, reading_id) AS run
  FROM usable WINDOW w AS (PARTITION BY meter_id ORDER BY ts, reading_id)
)
SELECT arg_min(reading_id, struct_pack(t := o.ts, r := reading_id)) AS first_reading_id, meter_id, status,
       min(o.ts) AS started_at, max(o.ts) AS last_seen_at,
       arg_max(struct_pack(n := next_ts), struct_pack(t := o.ts, r := reading_id)).n AS cleared_at,
       count(*) AS readings, any_value(z.area) AS area
FROM ordered o LEFT JOIN meter_zones z ON {PREFIX.replace('meter_id', 'o.meter_id')} = z.prefix
WHERE status IN ('Theft', 'Fault') GROUP BY meter_id, status, run
"""

FAULT_REPORT_CHECK_SQL = READINGS + """
, found AS (
  SELECT t.fault_id, trim(t.meter_id) AS meter_id, t.type, t.ts,
         arg_max(struct_pack(id := p.reading_id, ts := p.ts, status := p.status, load := CAST(p.load AS DOUBLE)),
                 struct_pack(t := p.ts, r := p.reading_id)) FILTER (WHERE p.reading_id IS NOT NULL) AS r
  FROM fault_tickets t LEFT JOIN parsed p ON trim(p.meter_id) = trim(t.meter_id) AND p.ts <= t.ts
  GROUP BY ALL
)
SELECT fault_id, meter_id, type, ts, r.id AS reading_id, r.ts AS reading_ts, r.status AS reading_status, r.load AS load_kw,
       CASE WHEN r IS NULL THEN NULL WHEN type = 'NO_LOAD' THEN r.load = 0 WHEN type = 'HIGH_LOAD' THEN r.load > 5
            WHEN type = 'POWER_FAULT' THEN r.status IS NOT DISTINCT FROM 'Fault' END AS confirmed
FROM found
"""

REGISTER_VS_TELEMETRY_SQL = READINGS + f"""
, reads AS (
  SELECT trim(meter_id) AS meter_id, read_at, register_kwh, min(read_id) AS read_id
  FROM register_reads WHERE register_kwh IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT *, lag(read_at) OVER w AS previous_read_at, register_kwh - lag(register_kwh) OVER w AS units,
         row_number() OVER w AS place
  FROM reads WINDOW w AS (PARTITION BY meter_id ORDER BY read_at, read_id)
),
deltas AS (SELECT trim(meter_id) AS meter_id, ts, {_DELTA} AS delta FROM parsed)
SELECT s.read_id, s.meter_id, s.previous_read_at, s.read_at, CAST(s.units AS DECIMAL(19,4)) AS register_units,
       count(d.ts) AS readings, CAST(coalesce(sum(d.delta), 0) AS DOUBLE) AS telemetry_kwh,
       CAST(coalesce(sum(d.delta), 0) - s.units AS DOUBLE) AS gap
FROM steps s LEFT JOIN deltas d ON d.meter_id = s.meter_id AND d.ts > s.previous_read_at AND d.ts <= s.read_at
WHERE s.place > 1 GROUP BY s.read_id, s.meter_id, s.previous_read_at, s.read_at, s.units
"""

ZONE_HOURLY_LOAD_SQL = READINGS + """
SELECT z.prefix, date_trunc('hour', p.ts) AS hour, count(*) AS readings, CAST(sum(p.load) AS DOUBLE) / count(*) AS mean_load,
       CAST(max(p.load) AS DOUBLE) AS peak_load,
       arg_max(trim(p.meter_id), struct_pack(l := p.load, r := -p.reading_id)) AS peak_meter
FROM parsed p JOIN meter_zones z ON p.raw_prefix = z.prefix WHERE p.ts IS NOT NULL GROUP BY ALL
"""

FAULT_TURNAROUND_SQL = f"""
WITH t AS (
  SELECT z.prefix, z.city, f.type, f.status, f.consumer_ack,
         CASE WHEN f.status = 'Resolved' THEN date_diff('microsecond', f.ts, f.resolved_at) / 3.6e9 END AS hours
  FROM fault_tickets f LEFT JOIN meter_zones z ON {PREFIX.replace('meter_id', 'f.meter_id')} = z.prefix
)
SELECT prefix, city, type, count(*) AS tickets, count(*) FILTER (WHERE status = 'Pending') AS pending,
       count(*) FILTER (WHERE status = 'Resolved') AS resolved,
       count(*) FILTER (WHERE status = 'Resolved' AND consumer_ack) AS acknowledged,
       avg(hours) AS mean_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM t GROUP BY ALL
"""

REVENUE_COLLECTION_SQL = f"""
SELECT z.prefix, z.city, CAST(date_trunc('month', u.ts) AS DATE) AS month, count(*) AS statements,
       sum(coalesce(u.units, 0)) AS units, sum(coalesce(u.amount, 0)) AS billed,
       sum(CASE WHEN u.is_paid THEN coalesce(u.amount, 0) ELSE 0 END) AS collected,
       sum(CASE WHEN u.is_paid THEN 0 ELSE coalesce(u.amount, 0) END) AS outstanding
FROM usage_history u LEFT JOIN meter_zones z ON {PREFIX.replace('meter_id', 'u.meter_id')} = z.prefix GROUP BY ALL
"""

THEFT_EVIDENCE_SQL = f"""
WITH reads AS (
  SELECT trim(meter_id) AS meter_id, read_at, register_kwh, min(read_id) AS read_id
  FROM register_reads WHERE register_kwh IS NOT NULL GROUP BY ALL
),
steps AS (SELECT meter_id, register_kwh - lag(register_kwh) OVER (PARTITION BY meter_id ORDER BY read_at, read_id) AS step FROM reads),
signs AS (
  SELECT trim(meter_id) AS meter_id, 1 AS kind FROM (SELECT DISTINCT * FROM meter_readings) WHERE status = 'Theft'
  UNION ALL SELECT trim(meter_id), 2 FROM alerts WHERE status = 'Theft' AND NOT is_read
  UNION ALL SELECT trim(meter_id), 3 FROM usage_history WHERE theft_risk = 'High'
  UNION ALL SELECT meter_id, 4 FROM steps WHERE step < 0
)
SELECT s.meter_id, any_value(z.area) AS area, count(*) FILTER (WHERE kind = 1) AS theft_readings,
       count(*) FILTER (WHERE kind = 2) AS unread_alerts, count(*) FILTER (WHERE kind = 3) AS high_risk_periods,
       count(*) FILTER (WHERE kind = 4) AS falling_reads, count(DISTINCT kind) AS sources
FROM signs s LEFT JOIN meter_zones z ON {PREFIX.replace('meter_id', 's.meter_id')} = z.prefix
WHERE s.meter_id <> '' GROUP BY s.meter_id
"""

METER_CONSUMPTION_GAP_SQL = READINGS + f"""
, measured AS (
  SELECT meter_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS readings, CAST(sum({_DELTA}) AS DOUBLE) AS kwh
  FROM usable GROUP BY ALL
),
billed AS (
  SELECT trim(meter_id) AS meter_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n, sum(coalesce(units, 0)) AS units
  FROM usage_history GROUP BY ALL
)
SELECT meter_id, month, readings, kwh AS telemetry_kwh, coalesce(n, 0) AS statements, coalesce(units, 0) AS billed_units,
       kwh - coalesce(units, 0) AS gap, kwh > coalesce(units, 0) AS under_billed
FROM measured LEFT JOIN billed USING (meter_id, month)
"""

OUTAGE_RELIABILITY_SQL = READINGS + f"""
, known AS (SELECT u.*, z.prefix FROM usable u JOIN meter_zones z ON {PREFIX.replace('meter_id', 'u.meter_id')} = z.prefix),
ordered AS (
  SELECT *, coalesce(lead(ts) OVER w, ts) AS until, coalesce(lag(status) OVER w, '') <> 'Fault' AS begins
  FROM known WINDOW w AS (PARTITION BY meter_id ORDER BY ts, reading_id)
),
parts AS (
  SELECT *, unnest(generate_series(date_trunc('month', ts), date_trunc('month', until), INTERVAL 1 MONTH)) AS month
  FROM ordered WHERE status = 'Fault'
),
cut AS (
  SELECT prefix, CAST(month AS DATE) AS month, begins AND month = date_trunc('month', ts) AS begins,
         date_diff('microsecond', greatest(ts, month), least(until, month + INTERVAL 1 MONTH)) AS micros
  FROM parts
),
sums AS (
  SELECT prefix, month, count(*) FILTER (WHERE begins) AS outages, sum(micros) / 3.6e9 AS hours
  FROM cut GROUP BY ALL HAVING outages > 0 OR hours > 0
),
sizes AS (SELECT prefix, count(DISTINCT meter_id) AS meters FROM known GROUP BY ALL)
SELECT prefix, month, meters, outages, hours, outages / meters AS outages_per_meter, hours / meters AS hours_per_meter
FROM sums JOIN sizes USING (prefix)
"""

THEFT_HOTSPOTS_SQL = READINGS + f"""
, last_seen AS (
  SELECT u.meter_id, arg_max(struct_pack(s := status), struct_pack(t := ts, r := reading_id)).s AS status,
         arg_max(struct_pack(lat := lat, lng := lng), struct_pack(t := ts, r := reading_id))
           FILTER (WHERE lat BETWEEN lat_min AND lat_max AND lng BETWEEN lng_min AND lng_max) AS p
  FROM usable u JOIN meter_zones z ON {PREFIX.replace('meter_id', 'u.meter_id')} = z.prefix GROUP BY u.meter_id
),
suspects AS (SELECT meter_id, p.lat AS lat, p.lng AS lng FROM last_seen WHERE status = 'Theft' AND p IS NOT NULL),
links AS (
  SELECT a.meter_id AS a, b.meter_id AS b FROM suspects a JOIN suspects b
  ON 2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
     + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) <= 0.5
),
reached AS (
  WITH RECURSIVE walk AS (SELECT a, b FROM links UNION SELECT w.a, l.b FROM walk w JOIN links l ON w.b = l.a)
  SELECT a, min(b) AS hotspot, count(*) AS meters FROM walk GROUP BY a
)
SELECT meter_id, lat, lng, hotspot, meters FROM suspects JOIN reached ON a = meter_id
"""
