WITH days AS (
  SELECT DISTINCT category, try_strptime(y || '-' || d, '%Y-%m-%d')::DATE AS day FROM raw_envelopes WHERE try_strptime(y || '-' || d, '%Y-%m-%d')::DATE IS NOT NULL
), spans AS (
  SELECT category, min(day) AS lo, max(day) AS hi FROM days GROUP BY category
), candidates AS (
  SELECT category, CAST(unnest(generate_series(lo + 1, hi - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans WHERE hi - lo >= 2
)
SELECT c.category, c.day FROM candidates c
ANTI JOIN days USING (category, day)
