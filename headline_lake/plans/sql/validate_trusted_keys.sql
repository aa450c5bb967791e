WITH e AS (
  SELECT *, strftime(timezone('UTC', (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)), '%Y-%m') AS expected_y, strftime(timezone('UTC', (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)), '%d') AS expected_d FROM trusted_articles
)
SELECT source_id, source_name, author, title, description, url, publishedAt, ingestion_timestamp, category, trusted_timestamp, y, d, expected_y, expected_d,
       CASE WHEN expected_y IS NULL THEN 'unparseable' WHEN y IS NULL OR d IS NULL THEN 'missing' ELSE 'shifted' END AS problem
FROM e WHERE y IS DISTINCT FROM expected_y OR d IS DISTINCT FROM expected_d
