WITH trusted AS (SELECT *, (CASE WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}') THEN try_cast(ingestion_timestamp AS TIMESTAMPTZ) END) AS seen_at, (CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(substr(publishedAt, 1, 10) || ' ' || substr(publishedAt, 12, 8) || '.' || rpad(substr(regexp_extract(publishedAt, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') || CASE WHEN regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) = '' THEN '+00:00' ELSE regexp_extract(publishedAt, '([+-]\d{2}:\d{2})$', 1) END AS TIMESTAMPTZ) END) AS published_utc FROM trusted_articles), terms AS (
  SELECT category, CAST(timezone('UTC', published_utc) AS DATE) AS published_date, url,
         unnest(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS term
  FROM trusted WHERE published_utc IS NOT NULL
), daily AS (
  SELECT category, published_date, term, count(DISTINCT url) AS articles FROM terms GROUP BY ALL HAVING count(DISTINCT url) > 0
), weekly AS (
  SELECT *, CAST(coalesce(sum(articles) OVER (PARTITION BY category, term ORDER BY published_date
         RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS BIGINT) AS previous_articles
  FROM daily
), scored AS (
  SELECT *, 7 * (articles + 1) / (previous_articles + 7) AS score FROM weekly
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category, published_date ORDER BY score DESC, articles DESC, term) AS INTEGER) AS rank
  FROM scored
)
SELECT category, published_date, rank, term, articles, previous_articles, score FROM ranked WHERE rank <= 20
