SELECT category, y, d, run, value, count(*) AS copies
FROM raw_envelopes GROUP BY category, y, d, run, value HAVING count(*) >= 2
