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
)
SELECT category, y, d, run, ingestion_timestamp, CAST(position AS INTEGER) AS position,
       (a IS NULL OR json_type(a) = 'NULL') AS is_null,
       a ->> '$.title' AS title, a ->> '$.url' AS url, a ->> '$.publishedAt' AS publishedAt
FROM elements
