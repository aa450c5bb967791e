WITH days AS (
  SELECT category, try_strptime(y || '-' || d, '%Y-%m-%d')::DATE AS day, run FROM raw_envelopes WHERE try_strptime(y || '-' || d, '%Y-%m-%d')::DATE IS NOT NULL
), latest AS (
  SELECT category, max(day) AS cursor_date FROM days GROUP BY category
), appended AS (
  SELECT 'raw' AS layer, l.category, l.cursor_date FROM latest l
), before AS (
  SELECT layer, category, max(cursor_date) AS before FROM cursor_log GROUP BY ALL
), after AS (
  SELECT layer, category, max(cursor_date) AS cursor_date
  FROM (SELECT layer, category, cursor_date FROM cursor_log UNION ALL SELECT * FROM appended)
  GROUP BY ALL
)
SELECT a.layer, a.category, a.cursor_date, coalesce(b.before IS NULL OR a.cursor_date > b.before, false) AS moved
FROM after a LEFT JOIN before b USING (layer, category)
