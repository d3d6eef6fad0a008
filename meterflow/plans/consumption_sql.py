"""Oracle SQL (DuckDB dialect) for the consumption queries, used as test oracles.

Each constant states in plain SQL what the matching query in
:mod:`meterflow.plans.consumption` returns, over the export registered as a
view named ``daily_consumption`` whose first two columns are ``cons_no`` and
``flag``.
"""

NUMBER_REGEX = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Distinct rows, consumer numbers with conflicting rows dropped; one row per cell.
CONSUMER_CELLS = f"""
WITH distinct_rows AS (SELECT DISTINCT * FROM daily_consumption),
consumers AS (
  SELECT * FROM distinct_rows
  WHERE cons_no IN (SELECT cons_no FROM distinct_rows GROUP BY cons_no HAVING count(*) = 1)
),
day_names AS (
  SELECT column_name AS day, CAST(column_index - 3 AS INTEGER) AS day_idx
  FROM duckdb_columns() WHERE table_name = 'daily_consumption' AND column_index > 2
),
raw_cells AS (
  SELECT cons_no, flag AS raw_flag,
         CAST(unnest(generate_series(0, len(list_value(*COLUMNS(* EXCLUDE (cons_no, flag)))) - 1))
              AS INTEGER) AS day_idx,
         unnest(list_value(*COLUMNS(* EXCLUDE (cons_no, flag)))) AS raw
  FROM consumers
),
cells AS (
  SELECT c.cons_no,
         CASE WHEN trim(c.raw_flag) = 'Theft' THEN 1
              WHEN regexp_full_match(trim(c.raw_flag), '{NUMBER_REGEX}')
                   AND round_even(CAST(trim(c.raw_flag) AS DOUBLE), 0) = 1 THEN 1
              ELSE 0 END AS flag,
         c.day_idx, n.day, c.raw,
         CASE WHEN regexp_full_match(trim(c.raw), '{NUMBER_REGEX}')
              THEN CAST(trim(c.raw) AS DOUBLE) END AS kwh
  FROM raw_cells c JOIN day_names n USING (day_idx)
),
features AS (
  SELECT cons_no, any_value(flag) AS flag,
         avg(kwh) AS mean_kwh, max(kwh) AS peak_kwh, min(kwh) AS min_kwh,
         stddev_pop(kwh) AS std_kwh, max(kwh) - min(kwh) AS range_kwh,
         CAST(count(*) FILTER (WHERE kwh = 0) AS INTEGER) AS zero_days,
         CAST(count(*) FILTER (WHERE kwh IS NULL) AS INTEGER) AS missing_days
  FROM cells GROUP BY cons_no
),
scores AS (
  SELECT cons_no, flag, mean_kwh,
         (mean_kwh - (SELECT avg(mean_kwh) FROM features))
         / (SELECT CASE WHEN stddev_pop(mean_kwh) = 0 THEN 1 ELSE stddev_pop(mean_kwh) END
            FROM features) AS z
  FROM features
)
"""

UNPIVOT_READINGS_SQL = CONSUMER_CELLS + "SELECT cons_no, flag, day_idx, day, kwh FROM cells"

JUNK_CELLS_SQL = CONSUMER_CELLS + f"""
SELECT cons_no, day_idx, day, raw FROM cells
WHERE raw IS NOT NULL AND NOT regexp_full_match(trim(raw), '{NUMBER_REGEX}')
"""

NORMALIZE_LABEL_SQL = CONSUMER_CELLS + f"""
SELECT flag AS raw_flag,
       CASE WHEN trim(flag) = 'Theft' THEN 1
            WHEN regexp_full_match(trim(flag), '{NUMBER_REGEX}')
                 AND round_even(CAST(trim(flag) AS DOUBLE), 0) = 1 THEN 1
            ELSE 0 END AS flag,
       count(*) AS consumers
FROM consumers GROUP BY flag
"""

ASSEMBLE_FEATURES_SQL = CONSUMER_CELLS + """
SELECT cons_no, any_value(flag) AS flag, list(coalesce(kwh, 0.0) ORDER BY day_idx) AS features
FROM cells GROUP BY cons_no
"""

CLASS_DISTRIBUTION_SQL = CONSUMER_CELLS + """
, labels AS (SELECT cons_no, any_value(flag) AS flag FROM cells GROUP BY cons_no),
classes AS (SELECT * FROM (VALUES (0), (1)) t(flag)),
counts AS (SELECT c.flag, count(l.cons_no) AS consumers FROM classes c
           LEFT JOIN labels l USING (flag) GROUP BY c.flag),
total AS (SELECT count(*) AS n FROM labels)
SELECT flag, consumers,
       coalesce(round(100.0 * consumers / nullif(n, 0), 2), 0.0) AS percent,
       coalesce(100.0 * (SELECT consumers FROM counts WHERE flag = 1) / nullif(n, 0), 0.0) < 20
         AS imbalanced
FROM counts, total
"""

LOAD_PROFILE_SQL = CONSUMER_CELLS + """
SELECT day_idx, day, count(kwh) AS present, avg(kwh) AS mean_kwh FROM cells GROUP BY day_idx, day
"""

LOAD_PROFILE_BY_CLASS_SQL = CONSUMER_CELLS + """
SELECT day_idx, day, avg(kwh) FILTER (WHERE flag = 0) AS mean_normal,
       avg(kwh) FILTER (WHERE flag = 1) AS mean_theft
FROM cells GROUP BY day_idx, day
"""

MISSING_MASK_SQL = CONSUMER_CELLS + """
, first_consumers AS (SELECT DISTINCT cons_no FROM cells ORDER BY cons_no LIMIT 100)
SELECT cons_no, day_idx, CAST(kwh IS NULL AS INTEGER) AS missing,
       (SELECT round(100.0 * count(*) FILTER (WHERE kwh IS NULL) / count(*), 2) FROM cells)
         AS missing_pct
FROM cells WHERE cons_no IN (SELECT cons_no FROM first_consumers)
"""

FEATURE_SUMMARY_SQL = CONSUMER_CELLS + """
, long AS (
  UNPIVOT (SELECT cons_no, mean_kwh, peak_kwh, min_kwh, std_kwh, range_kwh,
                  CAST(zero_days AS DOUBLE) AS zero_days,
                  CAST(missing_days AS DOUBLE) AS missing_days FROM features)
  ON mean_kwh, peak_kwh, min_kwh, std_kwh, range_kwh, zero_days, missing_days
  INTO NAME feature VALUE value
)
SELECT feature, count(value) AS count,
       CAST(round(avg(CAST(value AS DECIMAL(38,12))), 2) AS DOUBLE) AS mean,
       round(stddev_samp(value), 2) AS std, round(min(value), 2) AS min,
       {quartiles}, round(max(value), 2) AS max
FROM long GROUP BY feature
"""

FEATURE_MEANS_BY_CLASS_SQL = CONSUMER_CELLS + """
SELECT flag, {means}
FROM features GROUP BY flag
"""

FEATURE_MEANS_BY_CLASS_SQL = FEATURE_MEANS_BY_CLASS_SQL.format(means=", ".join(
    f"CAST(round(avg(CAST({f} AS DECIMAL(38,12))), 2) AS DOUBLE) AS {f}"
    for f in ("mean_kwh", "peak_kwh", "min_kwh", "std_kwh", "range_kwh", "zero_days",
              "missing_days")))

FEATURE_SUMMARY_SQL = FEATURE_SUMMARY_SQL.replace("{quartiles}", ", ".join(
    f"CAST(round(quantile_cont(CAST(value AS DECIMAL(38,12)), {p}), 2) AS DOUBLE) AS {n}"
    for n, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))))

FEATURE_TABLE_SQL = CONSUMER_CELLS + """
SELECT cons_no, flag, mean_kwh, peak_kwh, min_kwh, std_kwh, range_kwh, zero_days, missing_days
FROM features
"""

CONSUMER_ZSCORES_SQL = CONSUMER_CELLS + "SELECT cons_no, flag, mean_kwh, z FROM scores"

ANOMALY_SUMMARY_SQL = CONSUMER_CELLS + """
SELECT count(*) AS consumers, count(z) AS scored, avg(mean_kwh) AS mean_of_means,
       stddev_pop(mean_kwh) AS std_of_means,
       count(*) FILTER (WHERE z > 2.0) AS high, count(*) FILTER (WHERE z < -2.0) AS low,
       count(*) FILTER (WHERE abs(z) > 2.0) AS anomalies,
       coalesce(round(100.0 * count(*) FILTER (WHERE abs(z) > 2.0) / nullif(count(*), 0), 2), 0.0)
         AS anomaly_pct
FROM scores
"""

_TOP = """
SELECT CAST(row_number() OVER (ORDER BY {key} DESC, cons_no) AS INTEGER) AS rank, cons_no, flag,
       round(mean_kwh, 4) AS mean_kwh, round(z, 4) AS z,
       CASE WHEN abs(round(z, 4)) > 2.0 THEN 'Anomaly Detected' ELSE 'Normal' END AS verdict
FROM scores WHERE z IS NOT NULL ORDER BY {key} DESC, cons_no LIMIT 10
"""

TOP_SUSPECTS_SQL = CONSUMER_CELLS + _TOP.format(key="z")

TOP_SUSPECTS_ABS_SQL = CONSUMER_CELLS + _TOP.format(key="abs(z)")

SUSPECT_PRECISION_SQL = CONSUMER_CELLS + """
, top AS (SELECT * FROM scores WHERE z IS NOT NULL ORDER BY z DESC, cons_no LIMIT 10)
SELECT 10 AS top_n, CAST(count(*) AS INTEGER) AS listed,
       CAST(count(*) FILTER (WHERE flag = 1) AS INTEGER) AS hits,
       count(*) FILTER (WHERE flag = 1) / 10.0 AS precision
FROM top
"""

DATASET_PROFILE_SQL = CONSUMER_CELLS + """
SELECT count(DISTINCT cons_no) AS consumers, 365 AS days,
       (SELECT day FROM day_names ORDER BY day_idx LIMIT 1) AS first_day,
       (SELECT day FROM day_names ORDER BY day_idx DESC LIMIT 1) AS last_day,
       (SELECT count(*) FROM features WHERE flag = 0) AS normal,
       (SELECT count(*) FROM features WHERE flag = 1) AS theft,
       round(100.0 * (SELECT count(*) FROM features WHERE flag = 1) / count(DISTINCT cons_no), 2)
         AS theft_pct,
       100.0 * (SELECT count(*) FROM features WHERE flag = 1) / count(DISTINCT cons_no) < 20
         AS imbalanced,
       count(*) AS total_cells, count(*) FILTER (WHERE kwh IS NULL) AS missing_cells,
       round(100.0 * count(*) FILTER (WHERE kwh IS NULL) / count(*), 2) AS missing_pct,
       (SELECT count(*) FROM features WHERE missing_days > 0) AS series_with_gaps,
       avg(kwh) AS mean, median(kwh) AS median, stddev_pop(kwh) AS std, min(kwh) AS min,
       max(kwh) AS max, avg(kwh) FILTER (WHERE flag = 0) AS mean_normal,
       avg(kwh) FILTER (WHERE flag = 1) AS mean_theft
FROM cells
"""

# Brute-force neighbours: every pair of theft consumers, the k = min(5, m - 1) nearest kept.
SMOTE_NEIGHBORS_SQL = CONSUMER_CELLS + """
, vectors AS (
  SELECT cons_no, any_value(flag) AS flag, list(coalesce(kwh, 0.0) ORDER BY day_idx) AS v
  FROM cells GROUP BY cons_no
),
theft AS (SELECT * FROM vectors WHERE flag = 1),
pairs AS (
  SELECT a.cons_no, b.cons_no AS neighbour_cons_no,
         sqrt(list_sum(list_transform(list_zip(a.v, b.v), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
           AS distance
  FROM theft a JOIN theft b ON a.cons_no <> b.cons_no
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cons_no ORDER BY distance, neighbour_cons_no) AS rn
  FROM pairs
)
SELECT cons_no, CAST(rn AS INTEGER) AS neighbour_rank, neighbour_cons_no, distance FROM ranked
WHERE rn <= least(5, (SELECT count(*) FROM theft) - 1)
"""

VARIANT_DISTRIBUTION_SQL = CONSUMER_CELLS + """
, labels AS (SELECT cons_no, any_value(flag) AS flag FROM cells GROUP BY cons_no),
augmented AS (
  SELECT l.flag, v.theft_type FROM labels l,
  (VALUES ('Normal'), ('Partial_Bypass'), ('Total_Bypass'), ('Price_Shifting')) v(theft_type)
),
counts AS (
  SELECT 'theft_type' AS dimension, theft_type AS value, count(*) AS rows FROM augmented GROUP BY 2
  UNION ALL
  SELECT 'flag', CAST(flag AS VARCHAR), count(*) FROM augmented GROUP BY 2
)
SELECT dimension, value, rows, round(100.0 * rows / (SELECT count(*) FROM augmented), 2) AS percent
FROM counts
"""

WIDE_ROUNDTRIP_SQL = f"""
WITH distinct_rows AS (SELECT DISTINCT * FROM daily_consumption),
consumers AS (
  SELECT * FROM distinct_rows
  WHERE cons_no IN (SELECT cons_no FROM distinct_rows GROUP BY cons_no HAVING count(*) = 1)
)
SELECT cons_no,
       CASE WHEN trim(flag) = 'Theft' THEN 1
            WHEN regexp_full_match(trim(flag), '{NUMBER_REGEX}')
                 AND round_even(CAST(trim(flag) AS DOUBLE), 0) = 1 THEN 1
            ELSE 0 END AS flag,
       CASE WHEN regexp_full_match(trim(COLUMNS(* EXCLUDE (cons_no, flag))), '{NUMBER_REGEX}')
            THEN CAST(trim(COLUMNS(* EXCLUDE (cons_no, flag))) AS DOUBLE) END
FROM consumers
"""

THEFT_ONSET_SQL = CONSUMER_CELLS + """
, norms AS (SELECT day_idx, avg(kwh) AS norm FROM cells GROUP BY day_idx),
ratios AS (
  SELECT cons_no, day_idx, day, kwh, norm, kwh / norm AS ratio FROM cells JOIN norms USING (day_idx)
  WHERE kwh IS NOT NULL AND norm > 0
),
sides AS (
  SELECT *, count(*) OVER earlier AS p, avg(ratio) OVER earlier AS a, count(*) OVER later AS q, avg(ratio) OVER later AS b
  FROM ratios WINDOW earlier AS (PARTITION BY cons_no ORDER BY day_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     later AS (PARTITION BY cons_no ORDER BY day_idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
scored AS (
  SELECT *, p * q * (a - b) ** 2 / (p + q) AS score, max(p * q * (a - b) ** 2 / (p + q)) OVER (PARTITION BY cons_no) AS best
  FROM sides WHERE p >= 30 AND q >= 30 AND a - b > 1e-9
),
onsets AS (SELECT cons_no, arg_min(scored, day_idx) AS o FROM scored WHERE score >= best * (1 - 1e-9) GROUP BY cons_no)
SELECT c.cons_no, any_value(o.day) AS onset, any_value(o.a) AS before, any_value(o.b) AS after,
       sum(o.a * r.norm - r.kwh) AS lost_kwh
FROM consumers c LEFT JOIN onsets USING (cons_no) LEFT JOIN ratios r ON r.cons_no = c.cons_no AND r.day_idx >= o.day_idx
GROUP BY c.cons_no
"""
