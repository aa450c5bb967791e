WITH flagged AS (
  SELECT c.*,
         count(*) OVER (PARTITION BY layer, category, cursor_date, run, max_published_date, written_at) > 1 AS repeat,
         coalesce((SELECT max(e.cursor_date) FROM cursor_log e
                   WHERE e.layer = c.layer AND e.category = c.category AND e.written_at < c.written_at) > c.cursor_date, false) AS backward,
         coalesce(max_published_date > cursor_date, false) AS beyond
  FROM cursor_log c
)
SELECT * FROM flagged WHERE repeat OR backward OR beyond
