WITH attempts AS (
  SELECT *, CASE WHEN status_code = 200 AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                 THEN CAST(body AS JSON) END AS j
  FROM responses WHERE attempt IN (1, 2)
), requests AS (
  SELECT request_id, max(run_ts) AS run_ts, max(category) AS category,
         coalesce(max(CAST(j AS VARCHAR)) FILTER (WHERE attempt = 1), max(CAST(j AS VARCHAR)) FILTER (WHERE attempt = 2)) AS body
  FROM attempts GROUP BY request_id
), whole_runs AS (
  SELECT category, run_ts, CAST(timezone('UTC', run_ts) AS DATE) AS day
  FROM requests GROUP BY category, run_ts HAVING count(*) = count(body)
), loaded AS (
  -- A line loads with its own run, or with the first whole run that moves the raw cursor to its day.
  SELECT r.category, r.run_ts, CAST(r.body AS JSON) AS j, greatest(r.run_ts, min(w.run_ts)) AS trusted_timestamp
  FROM requests r JOIN whole_runs w ON w.category = r.category AND w.day >= CAST(timezone('UTC', r.run_ts) AS DATE)
  WHERE r.body IS NOT NULL GROUP BY r.request_id, r.category, r.run_ts, r.body
), elements AS (
  SELECT category, run_ts, trusted_timestamp, unnest(CAST(j -> '$.articles' AS JSON[])) AS a
  FROM loaded WHERE json_type(j, '$.articles') = 'ARRAY'
)
SELECT a ->> '$.source.id' AS source_id, a ->> '$.source.name' AS source_name,
         a ->> '$.author' AS author, a ->> '$.title' AS title,
         a ->> '$.description' AS description, a ->> '$.url' AS url,
         a ->> '$.publishedAt' AS publishedAt,
       strftime(timezone('UTC', run_ts), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', run_ts)) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(timezone('UTC', run_ts)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' AS ingestion_timestamp,
       category, trusted_timestamp,
       strftime(timezone('UTC', (CASE WHEN regexp_full_match((a ->> '$.publishedAt'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr((a ->> '$.publishedAt'), 1, 10) || ' ' || substr((a ->> '$.publishedAt'), 12, 8) || '.' || rpad(substr(regexp_extract((a ->> '$.publishedAt'), '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract((a ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract((a ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)), '%Y-%m') AS y,
       strftime(timezone('UTC', (CASE WHEN regexp_full_match((a ->> '$.publishedAt'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr((a ->> '$.publishedAt'), 1, 10) || ' ' || substr((a ->> '$.publishedAt'), 12, 8) || '.' || rpad(substr(regexp_extract((a ->> '$.publishedAt'), '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract((a ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract((a ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)), '%d') AS d
FROM elements
