WITH trusted AS (SELECT *, (CASE WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}') THEN try_cast(ingestion_timestamp AS TIMESTAMPTZ) END) AS seen_at, (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END) AS published_utc FROM trusted_articles)
SELECT url, count(*) AS sightings, count(DISTINCT (category, ingestion_timestamp)) AS snapshots,
       list_sort(list(DISTINCT category)) AS categories, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM trusted WHERE url IS NOT NULL GROUP BY url
