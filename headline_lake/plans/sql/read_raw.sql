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
SELECT category, y, d, run, NOT is_object AS broken, ingestion_timestamp, total_results,
       CAST(len(articles) AS INTEGER) AS article_count,
       CASE WHEN articles IS NOT NULL THEN coalesce(list_bool_or(list_transform(articles, lambda x: x IS NULL OR json_type(x) = 'NULL')), false) END AS has_null_element
FROM parsed WHERE NOT regexp_full_match(value, '\s*')
