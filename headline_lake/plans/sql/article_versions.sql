WITH trusted AS (SELECT *, (CASE WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}') THEN try_cast(ingestion_timestamp AS TIMESTAMPTZ) END) AS seen_at, (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END) AS published_utc FROM trusted_articles), wordings AS (
  SELECT DISTINCT ON (url, seen_at) url, seen_at, title, description FROM trusted
  WHERE url IS NOT NULL AND seen_at IS NOT NULL
  ORDER BY url, seen_at, title NULLS LAST, description NULLS LAST
), marked AS (
  SELECT *, CASE WHEN lag(seen_at) OVER w IS NOT NULL AND title IS NOT DISTINCT FROM lag(title) OVER w
                  AND description IS NOT DISTINCT FROM lag(description) OVER w THEN 0 ELSE 1 END AS new
  FROM wordings WINDOW w AS (PARTITION BY url ORDER BY seen_at)
), numbered AS (
  SELECT *, CAST(sum(new) OVER (PARTITION BY url ORDER BY seen_at) AS INTEGER) AS version FROM marked
), versions AS (
  SELECT url, version, any_value(title) AS title, any_value(description) AS description,
         min(seen_at) AS valid_from, count(*) AS snapshots
  FROM numbered GROUP BY url, version
)
SELECT url, version, title, description, valid_from,
       lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, snapshots
FROM versions
