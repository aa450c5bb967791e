SELECT run_ts, strftime(timezone('UTC', run_ts), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', run_ts)) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(timezone('UTC', run_ts)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00' AS stamp FROM (SELECT DISTINCT run_ts FROM responses)
