SELECT layer, category, max(cursor_date) AS cursor_date,
       max(max_published_date) FILTER (WHERE cursor_date = mc) AS max_published_date,
       count(*) AS appends
FROM (SELECT *, max(cursor_date) OVER (PARTITION BY layer, category) AS mc FROM cursor_log)
GROUP BY layer, category
