WITH lines AS (
  SELECT category, y, d, run, value,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
              THEN CAST(value AS JSON) END AS j
  FROM raw_envelopes
), parsed AS (
  SELECT category, y, d, run, value, j,
         j IS NOT NULL AS is_object,
         CASE WHEN json_type(j, '$.metadata.ingestion_timestamp') = 'VARCHAR'
              THEN j ->> '$.metadata.ingestion_timestamp' END AS ingestion_timestamp,
         CASE WHEN json_type(j, '$.data.totalResults') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(j ->> '$.data.totalResults' AS BIGINT) END AS total_results,
         CASE WHEN json_type(j, '$.data.articles') = 'ARRAY'
              THEN CAST(j -> '$.data.articles' AS JSON[]) END AS articles
  FROM lines
), elements AS (
  SELECT category, y, d, run, ingestion_timestamp,
         unnest(articles) AS a, unnest(generate_series(0, len(articles) - 1)) AS position
  FROM parsed WHERE articles IS NOT NULL AND len(articles) > 0
), trusted_rows AS (
  SELECT a ->> '$.source.id' AS source_id, a ->> '$.source.name' AS source_name,
         a ->> '$.author' AS author, a ->> '$.title' AS title,
         a ->> '$.description' AS description, a ->> '$.url' AS url,
         a ->> '$.publishedAt' AS publishedAt, ingestion_timestamp, category,
         TIMESTAMPTZ '2024-04-08 06:00:00+00' AS trusted_timestamp,
         strftime(timezone('UTC', (CASE WHEN regexp_full_match((a ->> '$.publishedAt'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr((a ->> '$.publishedAt'), 1, 10) || ' ' || substr((a ->> '$.publishedAt'), 12, 8) || '.' || rpad(substr(regexp_extract((a ->> '$.publishedAt'), '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract((a ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract((a ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)), '%Y-%m') AS y, strftime(timezone('UTC', (CASE WHEN regexp_full_match((a ->> '$.publishedAt'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr((a ->> '$.publishedAt'), 1, 10) || ' ' || substr((a ->> '$.publishedAt'), 12, 8) || '.' || rpad(substr(regexp_extract((a ->> '$.publishedAt'), '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract((a ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract((a ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)), '%d') AS d,
         y AS run_y, d AS run_d
  FROM elements WHERE ingestion_timestamp IS NOT NULL
), pairs AS (
  SELECT category,
         max(cursor_date) FILTER (WHERE layer = 'raw') AS raw_cursor,
         max(cursor_date) FILTER (WHERE layer = 'trusted') AS trusted_cursor
  FROM cursor_log GROUP BY category
), days AS (
  SELECT DISTINCT category, try_strptime(y || '-' || d, '%Y-%m-%d')::DATE AS day FROM raw_envelopes WHERE try_strptime(y || '-' || d, '%Y-%m-%d')::DATE IS NOT NULL
), firsts AS (SELECT category, min(day) AS first_day FROM days GROUP BY category),
ranges AS (
  SELECT p.category, coalesce(p.trusted_cursor + 1, f.first_day) AS start, p.raw_cursor
  FROM pairs p LEFT JOIN firsts f USING (category) WHERE p.raw_cursor IS NOT NULL AND coalesce(p.trusted_cursor + 1, f.first_day) <= p.raw_cursor
), batch_snaps AS (
  SELECT DISTINCT p.category, p.ingestion_timestamp FROM parsed p JOIN ranges r USING (category)
  WHERE p.ingestion_timestamp IS NOT NULL AND try_strptime(p.y || '-' || p.d, '%Y-%m-%d')::DATE BETWEEN r.start AND r.raw_cursor
), batch AS (
  SELECT t.* FROM trusted_rows t JOIN ranges r USING (category)
  WHERE try_strptime(t.run_y || '-' || t.run_d, '%Y-%m-%d')::DATE BETWEEN r.start AND r.raw_cursor
)
SELECT source_id, source_name, author, title, description, url, publishedAt, ingestion_timestamp, category, trusted_timestamp, y, d FROM trusted_articles t
WHERE NOT EXISTS (SELECT 1 FROM batch_snaps s WHERE s.category = t.category AND s.ingestion_timestamp = t.ingestion_timestamp)
UNION ALL
SELECT source_id, source_name, author, title, description, url, publishedAt, ingestion_timestamp, category, trusted_timestamp, y, d FROM batch
