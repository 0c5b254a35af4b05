"""Plain-SQL statements of the event study, for checking the Spark plans.

DuckDB queries over ``series_catalog``, ``series_observations`` and
``market_events``. The anchor uses DuckDB's native ``ASOF JOIN`` rather than
the interleaved window of the Spark job.
"""

SERIES_SCAN_SQL = r"""
WITH parsed AS (
  SELECT series_id,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g') AS DOUBLE) END AS value
  FROM series_observations
), d AS (
  SELECT series_id, date, min(value) AS value FROM parsed
  WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY series_id, date
)
SELECT series_id, date, value, CAST(row_number() OVER (PARTITION BY series_id ORDER BY date) AS INTEGER) AS obs_no
FROM d
"""

EVENT_SERIES_PAIRS_SQL = """
SELECT e.event_id, s.series_id, e.event_date, s.kind, CASE WHEN s.kind = 'pct' THEN '%' ELSE 'bp' END AS unit
FROM market_events e CROSS JOIN series_catalog s
"""

EVENT_ANCHOR_SQL = f"""
WITH obs AS ({SERIES_SCAN_SQL}), pairs AS ({EVENT_SERIES_PAIRS_SQL}),
a AS (
  SELECT p.event_id, p.series_id, o.date AS anchor_date, o.obs_no AS anchor_no, o.value AS anchor_value
  FROM pairs p ASOF JOIN obs o ON p.series_id = o.series_id AND p.event_date >= o.date
)
SELECT p.event_id, p.series_id, a.anchor_date, a.anchor_no, a.anchor_value
FROM pairs p LEFT JOIN a ON p.event_id = a.event_id AND p.series_id = a.series_id
"""

EVENT_WINDOW_SQL = f"""
WITH obs AS ({SERIES_SCAN_SQL}), a AS ({EVENT_ANCHOR_SQL})
SELECT a.event_id, a.series_id, CAST(o.obs_no - a.anchor_no AS INTEGER) AS "offset", o.date, o.value
FROM a JOIN obs o ON o.series_id = a.series_id AND o.obs_no BETWEEN a.anchor_no - 5 AND a.anchor_no + 5
"""

EVENT_CHANGE_SQL = f"""
WITH pairs AS ({EVENT_SERIES_PAIRS_SQL}), a AS ({EVENT_ANCHOR_SQL}), w AS ({EVENT_WINDOW_SQL}),
ends AS (SELECT event_id, series_id, max("offset") AS h, arg_max(value, "offset") AS end_value FROM w GROUP BY ALL),
c AS (
  SELECT p.event_id, p.series_id, p.unit, a.anchor_value AS start_value, ends.end_value,
         CAST(ends.h AS INTEGER) AS horizon_obs,
         round_even(CASE WHEN a.anchor_value IS NULL OR ends.end_value IS NULL THEN NULL
              WHEN p.kind = 'pct' THEN CASE WHEN a.anchor_value <> 0
                   THEN (ends.end_value / a.anchor_value - 1e0) * 100e0 END
              ELSE (ends.end_value - a.anchor_value) * 100e0 END * 100e0, 0) / 100e0 AS change
  FROM pairs p LEFT JOIN a USING (event_id, series_id) LEFT JOIN ends USING (event_id, series_id)
)
SELECT *, CASE WHEN change > 0 THEN 'positive' WHEN change < 0 THEN 'negative'
               WHEN change = 0 THEN 'neutral' END AS direction
FROM c
"""

WINDOW_PROFILE_SQL = f"""
WITH w AS ({EVENT_WINDOW_SQL}),
b AS (SELECT event_id, series_id, min(value) AS lo, max(value) AS hi, min(date) AS f, max(date) AS l
      FROM w GROUP BY ALL)
SELECT w.event_id, w.series_id, w."offset",
       (w.value - b.lo) / CASE WHEN b.hi = b.lo THEN 1e0 ELSE b.hi - b.lo END AS scaled,
       b.f AS first_date, b.l AS last_date, w."offset" = 0 AS is_anchor
FROM w JOIN b USING (event_id, series_id)
"""

EVENT_CATEGORY_IMPACT_SQL = f"""
SELECT e.category, c.series_id, count(*) AS events, avg(c.change) AS mean_change,
       min(c.change) AS min_change, max(c.change) AS max_change
FROM ({EVENT_CHANGE_SQL}) c JOIN market_events e USING (event_id)
WHERE c.change IS NOT NULL GROUP BY ALL
"""

EVENT_WINDOW_EXPORT_SQL = f"""
SELECT w.event_id, e.label AS event_label, w.series_id, s.label AS series_label, w.date, w.value
FROM ({EVENT_WINDOW_SQL}) w JOIN market_events e USING (event_id) JOIN series_catalog s USING (series_id)
"""

EVENT_OUTPUT_CHECKS_SQL = f"""
WITH a AS ({EVENT_ANCHOR_SQL}), w AS ({EVENT_WINDOW_SQL}),
per_pair AS (SELECT event_id, series_id, count(*) AS n FROM w GROUP BY ALL)
SELECT 'all_events' AS check_name, (SELECT count(*) FROM market_events) = (SELECT count(DISTINCT event_id) FROM a) AS passed
UNION ALL SELECT 'all_movements',
  (SELECT count(*) FROM a) = (SELECT count(*) FROM market_events) * (SELECT count(*) FROM series_catalog)
UNION ALL SELECT 'windows_present', NOT EXISTS (
  SELECT 1 FROM a LEFT JOIN per_pair p USING (event_id, series_id) WHERE a.anchor_no IS NOT NULL AND p.n IS NULL)
UNION ALL SELECT 'window_size', NOT EXISTS (SELECT 1 FROM per_pair WHERE n > 11)
"""
