SELECT url, list_sort(list(DISTINCT category)) AS categories, count(*) AS sightings
FROM trusted_articles WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT category) >= 2
