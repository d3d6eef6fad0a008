"""Oracle SQL (DuckDB dialect) for the telemetry queries, used as test oracles.

Readings are ``meter_readings`` rows counted once per ``reading_id``; loads are
parsed exactly as decimals; rounding of ratios uses integer arithmetic so that
exact ties round half away from zero.
"""

from meterflow.plans.consumption_sql import NUMBER_REGEX

LOAD = (f"coalesce(CASE WHEN regexp_full_match(trim(current_load), '{NUMBER_REGEX}') "
        "THEN CAST(trim(current_load) AS DECIMAL(24,6)) END, CAST(0 AS DECIMAL(24,6)))")
PREFIX = "array_to_string(string_split(trim(meter_id), '-')[1:2], '-')"

READINGS = f"""
WITH readings AS (SELECT DISTINCT * FROM meter_readings),
usable AS (
  SELECT reading_id, trim(meter_id) AS meter_id, ts, status, current_load, lat, lng, {LOAD} AS load
  FROM readings WHERE trim(meter_id) <> '' AND ts IS NOT NULL
),
parsed AS (SELECT *, {LOAD} AS load, {PREFIX} AS raw_prefix FROM readings)
"""

ACCUMULATE_ENERGY_SQL = READINGS + """
, deltas AS (
  SELECT reading_id, meter_id, ts, load,
         CAST(sign(CAST(load * 1000000 AS HUGEINT))
              * ((abs(CAST(load * 1000000 AS HUGEINT)) * 14 + 360000) // 720000) AS DECIMAL(18,0))
           / 10000 AS delta_raw
  FROM usable
),
running AS (
  SELECT d.*, CAST(d.delta_raw AS DECIMAL(18,4)) AS delta,
         CAST(coalesce(CAST(s.units AS DECIMAL(18,4)), CAST(50 AS DECIMAL(18,4)))
              + sum(CAST(d.delta_raw AS DECIMAL(18,4)))
                OVER (PARTITION BY d.meter_id ORDER BY d.ts, d.reading_id ROWS UNBOUNDED PRECEDING)
              AS DECIMAL(18,4)) AS units
  FROM deltas d LEFT JOIN meter_state s USING (meter_id)
)
SELECT reading_id, meter_id, ts, CAST(round(load, 3) AS DECIMAL(12,3)) AS load_kw, delta, units,
       CAST(trunc(units * 35) AS BIGINT) AS bill_est
FROM running
"""

LOAD_BY_TIME_BAND_SQL = READINGS + """
, banded AS (
  SELECT CASE WHEN hour(ts) BETWEEN 0 AND 5 THEN 'night'
              WHEN hour(ts) BETWEEN 7 AND 10 OR hour(ts) BETWEEN 18 AND 23 THEN 'peak'
              ELSE 'day' END AS band, load
  FROM parsed WHERE ts IS NOT NULL
)
SELECT b.band, count(x.load) AS readings,
       CAST(coalesce(sum(x.load), 0) AS DECIMAL(18,3)) AS load_sum,
       CAST(sum(x.load) AS DOUBLE) / nullif(count(x.load), 0) AS mean_load
FROM (VALUES ('night'), ('day'), ('peak')) b(band) LEFT JOIN banded x USING (band)
GROUP BY b.band
"""

ATTACH_ZONE_SQL = READINGS + """
SELECT p.reading_id, trim(p.meter_id) AS meter_id, z.prefix, z.city, z.area,
       CASE WHEN z.prefix IS NULL OR p.lat IS NULL OR p.lng IS NULL THEN NULL
            ELSE p.lat BETWEEN z.lat_min AND z.lat_max AND p.lng BETWEEN z.lng_min AND z.lng_max
       END AS in_zone
FROM parsed p LEFT JOIN meter_zones z ON p.raw_prefix = z.prefix
"""

MAP_POINTS_SQL = READINGS + """
SELECT reading_id, coalesce(meter_id, 'Unknown') AS meter_id, lat, lng,
       CASE WHEN status = 'Theft' THEN 'Theft' WHEN status = 'Fault' THEN 'Fault' ELSE 'Other' END
         AS kind,
       CAST(load AS DOUBLE) AS load
FROM parsed WHERE lat IS NOT NULL AND lng IS NOT NULL
"""

DERIVE_ALERTS_SQL = READINGS + f"""
SELECT u.reading_id AS alert_id, u.meter_id, u.status, 'Warning' AS type,
       CASE u.status WHEN 'Theft' THEN 'Theft Suspected' ELSE 'Supply Fault' END AS title,
       CASE u.status WHEN 'Theft' THEN 'Consumption pattern suggests tampering.'
                     ELSE 'Meter reports no load.' END AS description,
       z.area AS address, CAST(NULL AS VARCHAR) AS location, u.status = 'Fault' AS is_read,
       u.lat, u.lng, u.ts
FROM usable u LEFT JOIN meter_zones z ON {PREFIX.replace('meter_id', 'u.meter_id')} = z.prefix
WHERE u.status IN ('Theft', 'Fault')
"""

DERIVE_METER_LOGS_SQL = READINGS + """
SELECT reading_id AS log_id, meter_id, CAST(load AS DOUBLE) AS load_value,
       coalesce(status, '') AS status,
       CASE coalesce(status, '') WHEN 'Theft' THEN 'Theft Suspected' WHEN 'Fault' THEN 'Supply Fault'
            ELSE 'Routine Check' END AS title,
       CASE coalesce(status, '') WHEN 'Theft' THEN 'Consumption pattern suggests tampering.'
            WHEN 'Fault' THEN 'Meter reports no load.' ELSE 'Reading within expected range.' END
         AS description,
       coalesce(status = 'Theft', false) AS is_critical, ts
FROM usable
"""

_COUNTS = """
count(*) AS total, count(*) FILTER (WHERE status = 'Normal') AS normal,
count(*) FILTER (WHERE status = 'Theft') AS theft, count(*) FILTER (WHERE status = 'Fault') AS fault,
sum(load) FILTER (WHERE status = 'Theft') AS theft_load
"""
_EFF = "CAST(CASE WHEN total = 0 THEN 0 ELSE (200 * normal + total) // (2 * total) END AS INTEGER)"
_LOSS = ("CAST(CASE WHEN theft = 0 THEN 0 ELSE round((5 * theft - theft_load) * 720, 0) END "
         "AS BIGINT)")

KPI_BOARD_SQL = READINGS + f"""
, c AS (SELECT {_COUNTS} FROM parsed),
k AS (SELECT {_EFF} AS efficiency, {_LOSS} AS loss FROM c)
SELECT efficiency, loss, abs(loss) AS loss_abs,
       (SELECT count(*) FROM alerts WHERE status = 'Theft') AS active_cases,
       CAST(0 AS DECIMAL(18,2)) AS revenue, 62 AS last_month_eff,
       CAST(efficiency - 62 AS INTEGER) AS change
FROM k
"""

GRID_KPIS_SQL = READINGS + f"""
, c AS (SELECT {_COUNTS} FROM parsed)
SELECT total, normal, theft, fault, {_EFF} AS efficiency, {_LOSS} AS loss, abs({_LOSS}) AS loss_abs,
       {_LOSS} > 0 AS leakage
FROM c
"""

ZONE_STATUS_COUNTS_SQL = READINGS + f"""
, matched AS (SELECT p.*, z.prefix AS zone_prefix, z.city FROM parsed p
              LEFT JOIN meter_zones z ON p.raw_prefix = z.prefix),
per_zone AS (
  SELECT z.prefix, z.city, count(m.reading_id) AS total,
         count(*) FILTER (WHERE m.status = 'Normal') AS normal,
         count(*) FILTER (WHERE m.status = 'Theft') AS theft,
         count(*) FILTER (WHERE m.status = 'Fault') AS fault
  FROM meter_zones z LEFT JOIN matched m ON m.zone_prefix = z.prefix GROUP BY z.prefix, z.city
  UNION ALL
  SELECT NULL, NULL, count(*), count(*) FILTER (WHERE status = 'Normal'),
         count(*) FILTER (WHERE status = 'Theft'), count(*) FILTER (WHERE status = 'Fault')
  FROM matched WHERE zone_prefix IS NULL HAVING count(*) > 0
)
SELECT prefix, city, total AS readings, normal, theft, fault, {_EFF} AS efficiency FROM per_zone
"""

ZONE_THEFT_LOSS_SQL = READINGS + f"""
, per_zone AS (
  SELECT z.prefix, z.city, count(p.reading_id) AS theft, sum(p.load) AS theft_load
  FROM meter_zones z LEFT JOIN parsed p ON p.raw_prefix = z.prefix AND p.status = 'Theft'
  GROUP BY z.prefix, z.city
),
l AS (SELECT prefix, city, theft, CAST(coalesce(theft_load, 0) AS DECIMAL(18,3)) AS theft_load,
             {_LOSS} AS loss FROM per_zone)
SELECT prefix, city, theft, theft_load, loss, abs(loss) AS loss_abs,
       CAST(row_number() OVER (ORDER BY abs(loss) DESC, prefix) AS INTEGER) AS rank
FROM l
"""

TELEMETRY_VALIDATION_SQL = READINGS + f"""
, z AS (SELECT p.*, m.prefix AS zp, m.lat_min, m.lat_max, m.lng_min, m.lng_max
        FROM parsed p LEFT JOIN meter_zones m ON p.raw_prefix = m.prefix)
SELECT (SELECT count(*) FROM meter_readings) AS rows, count(*) AS readings,
       (SELECT count(*) FROM meter_readings) - count(*) AS redelivered,
       count(*) FILTER (WHERE meter_id IS NULL OR trim(meter_id) = '') AS null_meter,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE current_load IS NULL) AS null_load,
       count(*) FILTER (WHERE current_load IS NOT NULL
                        AND NOT regexp_full_match(trim(current_load), '{NUMBER_REGEX}')) AS bad_load,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Normal', 'Theft', 'Fault'))
         AS unknown_status,
       count(*) FILTER (WHERE lat IS NULL OR lng IS NULL) AS missing_coords,
       count(*) FILTER (WHERE lat = 0 AND lng = 0) AS zero_coords,
       count(*) FILTER (WHERE zp IS NULL) AS unknown_zone,
       count(*) FILTER (WHERE zp IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
                        AND NOT (lat BETWEEN lat_min AND lat_max AND lng BETWEEN lng_min AND lng_max))
         AS outside_zone
FROM z
"""

TELEMETRY_TYPED_SQL = READINGS + """
SELECT reading_id, meter_id, ts, coalesce(status, '') AS status,
       CAST(round(load, 3) AS DECIMAL(12,3)) AS load_kw, lat, lng
FROM usable
"""

METER_STATE_SQL = READINGS + f"""
, deltas AS (
  SELECT *, CAST(CAST(sign(CAST(load * 1000000 AS HUGEINT))
              * ((abs(CAST(load * 1000000 AS HUGEINT)) * 14 + 360000) // 720000) AS DECIMAL(18,0))
              / 10000 AS DECIMAL(18,4)) AS delta
  FROM usable
),
totals AS (
  SELECT meter_id, sum(delta) AS used,
         arg_max(struct_pack(load_kw := CAST(round(load, 3) AS DOUBLE), status := coalesce(status, ''),
                             lat := lat, lng := lng, ts := ts), struct_pack(t := ts, r := reading_id))
           AS l
  FROM deltas GROUP BY meter_id
),
merged AS (
  SELECT coalesce(t.meter_id, s.meter_id) AS meter_id, t.used, t.l, s.* EXCLUDE (meter_id),
         s.meter_id IS NOT NULL AS in_state
  FROM totals t FULL JOIN meter_state s ON t.meter_id = s.meter_id
),
units AS (
  SELECT *, CAST(coalesce(CAST(units AS DECIMAL(18,4)), CAST(50 AS DECIMAL(18,4))) + used
                 AS DECIMAL(18,4)) AS new_units FROM merged
)
SELECT u.meter_id,
       CASE WHEN used IS NOT NULL THEN l.load_kw ELSE load_kw END AS load_kw,
       CASE WHEN used IS NOT NULL THEN new_units ELSE CAST(units AS DECIMAL(18,4)) END AS units,
       CASE WHEN used IS NOT NULL THEN CAST(trunc(new_units * 35) AS BIGINT) ELSE bill_est END
         AS bill_est,
       CASE WHEN used IS NOT NULL THEN l.status ELSE status END AS status,
       CASE WHEN in_state THEN u.area ELSE z.area END AS area,
       CASE WHEN in_state THEN u.city ELSE z.city END AS city,
       CASE WHEN used IS NOT NULL THEN l.lat ELSE lat END AS lat,
       CASE WHEN used IS NOT NULL THEN l.lng ELSE lng END AS lng,
       CASE WHEN used IS NOT NULL THEN l.ts ELSE ts END AS ts
FROM units u LEFT JOIN meter_zones z ON {PREFIX.replace('meter_id', 'u.meter_id')} = z.prefix
"""

ZONE_MONTHLY_THEFT_LOSS_SQL = READINGS + f"""
, per AS (
  SELECT z.prefix, z.city, CAST(date_trunc('month', p.ts) AS DATE) AS month, count(*) AS theft,
         sum(p.load) AS theft_load
  FROM parsed p JOIN meter_zones z ON p.raw_prefix = z.prefix
  WHERE p.ts IS NOT NULL AND p.status = 'Theft'
  GROUP BY z.prefix, z.city, month
)
SELECT prefix, city, month, theft, CAST(theft_load AS DECIMAL(18,3)) AS theft_load,
       {_LOSS} AS loss, abs({_LOSS}) AS loss_abs
FROM per
"""

METER_DAILY_ENERGY_SQL = READINGS + """
SELECT meter_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       CAST(sum(CAST(CAST(sign(CAST(load * 1000000 AS HUGEINT))
                    * ((abs(CAST(load * 1000000 AS HUGEINT)) * 14 + 360000) // 720000)
                    AS DECIMAL(18,0)) / 10000 AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS energy_kwh,
       avg(CAST(load AS DOUBLE)) AS mean_load, CAST(max(load) AS DECIMAL(18,3)) AS peak_load
FROM usable GROUP BY meter_id, CAST(ts AS DATE)
"""
