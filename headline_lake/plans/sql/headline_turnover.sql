WITH trusted AS (SELECT *, (CASE WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}') THEN try_cast(ingestion_timestamp AS TIMESTAMPTZ) END) AS seen_at, (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END) AS published_utc FROM trusted_articles), listed AS (
  SELECT DISTINCT category, seen_at AS snapshot_at, lower(regexp_extract(regexp_replace(regexp_extract(url, '^([^?#]*)', 1), '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^([^/]*)', 1))
  || regexp_replace(regexp_extract(regexp_replace(regexp_extract(url, '^([^?#]*)', 1), '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^[^/]*(.*)$', 1), '/+$', '')
  || CASE WHEN array_to_string(list_filter(string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&'), lambda p: p <> '' AND NOT regexp_matches(p, '^(utm_[^=]*|ref)(=|$)')), '&') <> ''
          THEN '?' || array_to_string(list_filter(string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&'), lambda p: p <> '' AND NOT regexp_matches(p, '^(utm_[^=]*|ref)(=|$)')), '&')
          ELSE '' END AS article
  FROM trusted WHERE seen_at IS NOT NULL
), snapshots AS (
  SELECT category, snapshot_at, lag(snapshot_at) OVER (PARTITION BY category ORDER BY snapshot_at) AS previous_at
  FROM (SELECT DISTINCT category, snapshot_at FROM listed)
)
SELECT s.category, s.snapshot_at, s.previous_at,
       (SELECT count(article) FROM listed l WHERE l.category = s.category AND l.snapshot_at = s.snapshot_at) AS listed,
       (SELECT count(article) FROM listed l WHERE l.category = s.category AND l.snapshot_at = s.snapshot_at
        AND NOT EXISTS (SELECT 1 FROM listed b WHERE b.category = s.category AND b.snapshot_at = s.previous_at AND b.article = l.article)) AS entered,
       (SELECT count(article) FROM listed l WHERE l.category = s.category AND l.snapshot_at = s.snapshot_at
        AND EXISTS (SELECT 1 FROM listed b WHERE b.category = s.category AND b.snapshot_at = s.previous_at AND b.article = l.article)) AS stayed,
       (SELECT count(article) FROM listed l WHERE l.category = s.category AND l.snapshot_at = s.previous_at
        AND NOT EXISTS (SELECT 1 FROM listed b WHERE b.category = s.category AND b.snapshot_at = s.snapshot_at AND b.article = l.article)) AS dropped
FROM snapshots s
