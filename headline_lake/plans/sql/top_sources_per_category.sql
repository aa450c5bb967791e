WITH c AS (
  SELECT category, source_name, count(*) AS sightings FROM trusted_articles WHERE source_name IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY sightings DESC, source_name COLLATE "binary" ASC) AS rank FROM c
)
SELECT category, CAST(rank AS INTEGER) AS rank, source_name, sightings FROM r WHERE rank <= 10
