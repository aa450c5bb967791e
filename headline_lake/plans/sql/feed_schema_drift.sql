WITH texts AS (
    SELECT value, strptime(y || '-' || d, '%Y-%m-%d')::DATE AS day, row_number() OVER () AS line
    FROM raw_envelopes
    WHERE CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END
),
fields AS (
    SELECT line, day, regexp_replace(substr(t.fullkey, 3), '\[[0-9]+\]', '[]', 'g') AS path,
           CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                       WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
    FROM texts, json_tree(value::JSON) AS t
    WHERE t.fullkey <> '$'
)
SELECT path, type, count(*) AS occurrences, count(DISTINCT line) AS lines, min(day) AS first_day, max(day) AS last_day
FROM fields GROUP BY path, type
