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
SELECT run, category, count(*) AS attempts,
       count(*) FILTER (WHERE ok) AS ok,
       count(*) FILTER (WHERE NOT ok AND status_code = 200) AS bad_payload,
       count(*) FILTER (WHERE status_code = 429) AS rate_limited,
       count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (WHERE status_code IS NULL) AS no_response,
       count(*) FILTER (WHERE status_code IS NOT NULL AND status_code NOT IN (200, 429) AND NOT (status_code BETWEEN 500 AND 599)) AS other_status
FROM bodies GROUP BY run, category
