WITH p AS (
  SELECT category, source_name,
         CAST(timezone('UTC', (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)) AS DATE) AS published_date
  FROM trusted_articles
), c AS (
  SELECT category, published_date, source_name, count(*) AS sightings
  FROM p WHERE published_date IS NOT NULL GROUP BY ALL
)
SELECT category, published_date, source_name, sightings,
       sum(sightings) OVER (PARTITION BY category, published_date) AS day_sightings,
       sightings / sum(sightings) OVER (PARTITION BY category, published_date) AS share
FROM c
