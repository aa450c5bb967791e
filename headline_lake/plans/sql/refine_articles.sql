WITH trusted AS (SELECT *, (CASE WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}') THEN try_cast(ingestion_timestamp AS TIMESTAMPTZ) END) AS seen_at, (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END) AS published_utc FROM trusted_articles), c AS (
  SELECT *, lower(regexp_extract(regexp_replace(regexp_extract(url, '^([^?#]*)', 1), '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^([^/]*)', 1))
  || regexp_replace(regexp_extract(regexp_replace(regexp_extract(url, '^([^?#]*)', 1), '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^[^/]*(.*)$', 1), '/+$', '')
  || CASE WHEN array_to_string(list_filter(string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&'), lambda p: p <> '' AND NOT regexp_matches(p, '^(utm_[^=]*|ref)(=|$)')), '&') <> ''
          THEN '?' || array_to_string(list_filter(string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&'), lambda p: p <> '' AND NOT regexp_matches(p, '^(utm_[^=]*|ref)(=|$)')), '&')
          ELSE '' END AS canonical_url, -epoch_us(seen_at) AS age
  FROM trusted WHERE url IS NOT NULL AND seen_at IS NOT NULL
)
SELECT canonical_url,
       (min(struct_pack(age, v := title)) FILTER (WHERE title IS NOT NULL)).v AS title,
       (min(struct_pack(age, v := description)) FILTER (WHERE description IS NOT NULL)).v AS description,
       (min(struct_pack(age, v := author)) FILTER (WHERE author IS NOT NULL)).v AS author,
       (min(struct_pack(age, v := source_name)) FILTER (WHERE source_name IS NOT NULL)).v AS source_name,
       (min(struct_pack(age, v := published_utc)) FILTER (WHERE published_utc IS NOT NULL)).v AS published_at,
       list_sort(list(DISTINCT category)) AS categories, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(*) AS sightings
FROM c GROUP BY canonical_url
