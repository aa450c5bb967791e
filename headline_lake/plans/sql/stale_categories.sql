WITH pairs AS (
  SELECT category,
         max(cursor_date) FILTER (WHERE layer = 'raw') AS raw_cursor,
         max(cursor_date) FILTER (WHERE layer = 'trusted') AS trusted_cursor
  FROM cursor_log GROUP BY category
)
SELECT category, raw_cursor, trusted_cursor, coalesce(trusted_cursor >= raw_cursor, false) AS skip
FROM pairs WHERE raw_cursor IS NOT NULL
