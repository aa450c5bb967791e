WITH cursors AS (
  SELECT category, max(cursor_date) AS raw_cursor FROM cursor_log WHERE layer = 'raw' GROUP BY category
), per_day AS (
  SELECT category, try_strptime(y || '-' || d, '%Y-%m-%d')::DATE AS day, count(DISTINCT run) AS runs, count(*) AS lines
  FROM raw_envelopes WHERE try_strptime(y || '-' || d, '%Y-%m-%d')::DATE IS NOT NULL GROUP BY ALL
)
SELECT p.category, p.day, p.runs, p.lines FROM per_day p LEFT JOIN cursors c USING (category)
WHERE c.raw_cursor IS NULL OR p.day > c.raw_cursor
