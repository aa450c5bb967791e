SELECT publishedAt, (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END) AS published_utc,
       strftime(timezone('UTC', (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)), '%Y-%m') AS y, strftime(timezone('UTC', (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)), '%d') AS d
FROM (SELECT DISTINCT publishedAt FROM trusted_articles)
