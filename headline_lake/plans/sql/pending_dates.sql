WITH pairs AS (
  SELECT category,
         max(cursor_date) FILTER (WHERE layer = 'raw') AS raw_cursor,
         max(cursor_date) FILTER (WHERE layer = 'trusted') AS trusted_cursor
  FROM cursor_log GROUP BY category
), days AS (
  SELECT DISTINCT category, try_strptime(y || '-' || d, '%Y-%m-%d')::DATE AS day FROM raw_envelopes WHERE try_strptime(y || '-' || d, '%Y-%m-%d')::DATE IS NOT NULL
), firsts AS (SELECT category, min(day) AS first_day FROM days GROUP BY category),
ranges AS (
  SELECT p.category, coalesce(p.trusted_cursor + 1, f.first_day) AS start, p.raw_cursor
  FROM pairs p LEFT JOIN firsts f USING (category) WHERE p.raw_cursor IS NOT NULL
), listed AS (
  SELECT category, CAST(unnest(generate_series(start, raw_cursor, INTERVAL 1 DAY)) AS DATE) AS day
  FROM ranges WHERE start <= raw_cursor
)
SELECT l.category, l.day, (d.day IS NOT NULL) AS has_data
FROM listed l LEFT JOIN days d ON d.category = l.category AND d.day = l.day
