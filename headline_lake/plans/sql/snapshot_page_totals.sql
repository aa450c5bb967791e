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
), pages AS (
  SELECT category, ingestion_timestamp, value, any_value(total_results) AS declared,
         coalesce(len(list_filter(any_value(articles), lambda a: json_type(a) <> 'NULL')), 0) AS articles
  FROM parsed WHERE ingestion_timestamp IS NOT NULL GROUP BY category, ingestion_timestamp, value
), totals AS (
  SELECT category, ingestion_timestamp, count(*) AS pages, max(declared) AS declared_total,
         CAST(sum(articles) AS BIGINT) AS articles
  FROM pages GROUP BY category, ingestion_timestamp
)
SELECT *, declared_total - articles AS missing, declared_total > articles AS truncated FROM totals
