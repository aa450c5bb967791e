WITH parsed AS (
  SELECT *,
         CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS j
  FROM responses
), bodies AS (
  SELECT *, j IS NOT NULL AS is_object, coalesce(status_code = 200, false) AND j IS NOT NULL AS ok,
         CASE WHEN json_type(j, '$.totalResults') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> '$.totalResults' AS BIGINT) END AS total_results,
         CASE WHEN json_type(j, '$.articles') = 'ARRAY' THEN CAST(json_array_length(j, '$.articles') AS INTEGER) END AS article_count,
         CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j ->> '$.status' END AS status
  FROM parsed
)
SELECT response_id, category, run, strftime(timezone('UTC', run_ts), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', run_ts)) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(timezone('UTC', run_ts)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' AS ingestion_timestamp, body AS data,
       strftime(timezone('UTC', run_ts), '%Y-%m') AS y, strftime(timezone('UTC', run_ts), '%d') AS d
FROM bodies WHERE ok
