WITH t AS (
  SELECT path, layer, category,
         trim(regexp_replace(body, '^\x{FEFF}', ''), ' ' || chr(9) || chr(13) || chr(10)) AS b
  FROM cursor_files
)
SELECT path, layer, category,
       CASE WHEN regexp_full_match(b, '\d{4}-\d{2}-\d{2}') THEN try_strptime(b, '%Y-%m-%d')::DATE END AS cursor_date,
       (CASE WHEN regexp_full_match(b, '\d{4}-\d{2}-\d{2}') THEN try_strptime(b, '%Y-%m-%d')::DATE END) IS NOT NULL AS valid
FROM t
