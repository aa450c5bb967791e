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
)
SELECT category, ingestion_timestamp,
       count(DISTINCT run) AS runs, count(*) AS lines, count(DISTINCT value) AS distinct_lines,
       CAST(coalesce(sum(coalesce(len(articles), 0)), 0) AS BIGINT) AS articles,
       CAST(coalesce(sum(coalesce(len(list_filter(articles, lambda x: x IS NULL OR json_type(x) = 'NULL')), 0)), 0) AS BIGINT) AS null_elements,
       max(total_results) AS declared_total,
       min(list_min(list_transform(articles, lambda x: (CASE WHEN regexp_full_match((x ->> '$.publishedAt'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr((x ->> '$.publishedAt'), 1, 10) || ' ' || substr((x ->> '$.publishedAt'), 12, 8) || '.' || rpad(substr(regexp_extract((x ->> '$.publishedAt'), '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract((x ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract((x ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)))) AS min_published_utc,
       max(list_max(list_transform(articles, lambda x: (CASE WHEN regexp_full_match((x ->> '$.publishedAt'), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr((x ->> '$.publishedAt'), 1, 10) || ' ' || substr((x ->> '$.publishedAt'), 12, 8) || '.' || rpad(substr(regexp_extract((x ->> '$.publishedAt'), '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract((x ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract((x ->> '$.publishedAt'), '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END)))) AS max_published_utc
FROM parsed WHERE ingestion_timestamp IS NOT NULL
GROUP BY category, ingestion_timestamp
