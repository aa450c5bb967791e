SELECT category, y, d, count(*) AS rows, count(DISTINCT ingestion_timestamp) AS snapshots,
       count(DISTINCT url) AS distinct_urls, count(*) FILTER (WHERE url IS NULL) AS null_urls,
       count(DISTINCT trusted_timestamp) AS loads
FROM trusted_articles GROUP BY category, y, d
