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
), a AS (
  SELECT request_id, max(run) AS run, max(category) AS category, max(page) AS page, max(run_ts) AS run_ts,
         max(struct_pack(ok, status_code, error, body, total_results, article_count)) FILTER (WHERE attempt = 1) AS a1,
         max(struct_pack(ok, status_code, error, body, total_results, article_count)) FILTER (WHERE attempt = 2) AS a2
  FROM bodies WHERE attempt IN (1, 2) GROUP BY request_id
), o AS (
  SELECT *, a2 IS NOT NULL AND NOT coalesce(a1.ok, false) AS retried FROM a
), outcomes AS (
  SELECT request_id, run, category, page, run_ts,
         CAST((a1 IS NOT NULL)::INT + retried::INT AS INTEGER) AS attempts,
         coalesce(CASE WHEN retried THEN a2.ok ELSE a1.ok END, false) AS ok,
         CASE WHEN retried THEN 2 WHEN a1 IS NOT NULL THEN 1 END AS final_attempt,
         CASE WHEN retried THEN a2.status_code ELSE a1.status_code END AS status_code,
         CASE WHEN retried THEN a2.error ELSE a1.error END AS error,
         CASE WHEN retried THEN a2.total_results ELSE a1.total_results END AS total_results,
         coalesce(CASE WHEN retried THEN a2.article_count ELSE a1.article_count END, 0) AS article_count
  FROM o
)
SELECT request_id, category, run, strftime(timezone('UTC', run_ts), '%Y-%m') AS y,
       strftime(timezone('UTC', run_ts), '%d') AS d, strftime(timezone('UTC', run_ts), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', run_ts)) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(timezone('UTC', run_ts)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' AS ingestion_timestamp,
       total_results, CAST(article_count AS INTEGER) AS article_count
FROM outcomes WHERE ok
