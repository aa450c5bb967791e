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
), counting AS (
  SELECT DISTINCT category, ingestion_timestamp FROM parsed WHERE ingestion_timestamp IS NOT NULL
), rc AS (
  SELECT category, ingestion_timestamp, source_id, source_name, author, title, description, url, publishedAt, count(*) AS n FROM trusted_rows GROUP BY ALL
), tc AS (
  SELECT category, ingestion_timestamp, source_id, source_name, author, title, description, url, publishedAt, count(*) AS n FROM trusted_articles GROUP BY ALL
), j AS (
  SELECT coalesce(rc.category, tc.category) AS category, coalesce(rc.ingestion_timestamp, tc.ingestion_timestamp) AS ingestion_timestamp,
         coalesce(rc.n, 0) AS raw_n, coalesce(tc.n, 0) AS trusted_n
  FROM rc FULL OUTER JOIN tc ON rc.category IS NOT DISTINCT FROM tc.category
   AND rc.ingestion_timestamp IS NOT DISTINCT FROM tc.ingestion_timestamp
   AND rc.source_id IS NOT DISTINCT FROM tc.source_id AND rc.source_name IS NOT DISTINCT FROM tc.source_name
   AND rc.author IS NOT DISTINCT FROM tc.author AND rc.title IS NOT DISTINCT FROM tc.title
   AND rc.description IS NOT DISTINCT FROM tc.description AND rc.url IS NOT DISTINCT FROM tc.url
   AND rc.publishedAt IS NOT DISTINCT FROM tc.publishedAt
), s AS (
  SELECT category, ingestion_timestamp, CAST(sum(raw_n) AS BIGINT) AS raw_rows, CAST(sum(trusted_n) AS BIGINT) AS trusted_rows,
         bool_or(raw_n <> trusted_n) AS diff
  FROM j GROUP BY ALL
), allsnap AS (
  SELECT category, ingestion_timestamp FROM counting UNION SELECT category, ingestion_timestamp FROM s
)
SELECT a.category, a.ingestion_timestamp, coalesce(s.raw_rows, 0) AS raw_rows, coalesce(s.trusted_rows, 0) AS trusted_rows,
       CASE WHEN c.category IS NOT NULL AND coalesce(s.trusted_rows, 0) = 0 THEN 'raw_only'
            WHEN c.category IS NULL THEN 'trusted_only'
            WHEN NOT coalesce(s.diff, false) THEN 'match' ELSE 'differs' END AS status
FROM allsnap a LEFT JOIN s USING (category, ingestion_timestamp)
LEFT JOIN counting c USING (category, ingestion_timestamp)
