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
), bad AS (
  SELECT category, try_strptime(y || '-' || d, '%Y-%m-%d')::DATE AS day, run,
         CASE WHEN NOT is_object THEN 'unparseable' ELSE 'no_ingestion_timestamp' END AS reason
  FROM parsed WHERE NOT regexp_full_match(value, '\s*') AND ingestion_timestamp IS NULL
)
SELECT category, day, reason, count(*) AS lines, count(DISTINCT run) AS runs FROM bad GROUP BY ALL
