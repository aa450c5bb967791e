WITH RECURSIVE trusted AS (
  SELECT url, title, source_name,
         CASE WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}')
              THEN try_cast(ingestion_timestamp AS TIMESTAMPTZ) END AS seen_at
  FROM trusted_articles
), listed AS (
  SELECT *, min(seen_at) OVER (PARTITION BY url) AS first_seen, max(seen_at) OVER (PARTITION BY url) AS last_seen
  FROM trusted WHERE url IS NOT NULL AND seen_at IS NOT NULL
), articles AS (
  SELECT url, first_seen, list_distinct(regexp_extract_all(lower(min(title)), '[\p{L}\p{M}\p{Nd}]+')) AS terms
  FROM listed WHERE seen_at = last_seen GROUP BY url, first_seen
), term_rows AS (
  SELECT url, first_seen, len(terms) AS size, unnest(terms) AS term FROM articles
), links AS (
  SELECT a.url AS a, b.url AS b FROM term_rows a JOIN term_rows b USING (term)
  WHERE abs(epoch_us(a.first_seen) - epoch_us(b.first_seen)) <= 72 * 3600 * 1000000::BIGINT
  GROUP BY a.url, b.url, a.size, b.size HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
), reached AS (
  SELECT url AS a, url AS b FROM articles
  UNION
  SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
), stories AS (
  SELECT a AS url, min(b) AS story FROM reached GROUP BY a
), named AS (
  SELECT story, arg_min(url, (first_seen, url)) AS story_url, count(*) AS articles
  FROM stories JOIN articles USING (url) GROUP BY story
), outlets AS (
  SELECT story, count(DISTINCT source_name) AS outlets FROM stories JOIN trusted_articles USING (url) GROUP BY story
)
SELECT url, story_url, articles, outlets FROM stories JOIN named USING (story) JOIN outlets USING (story)
