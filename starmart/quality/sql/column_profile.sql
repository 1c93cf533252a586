WITH cells AS (
    SELECT row_id, column_name, trim(text, ' ') AS text
    FROM product_export UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), most_frequent AS (
    SELECT DISTINCT ON (column_name) column_name, text AS top_value, count(*) AS top_rows
    FROM cells WHERE text <> '' GROUP BY column_name, text ORDER BY top_rows DESC, top_value
)
SELECT column_name,
       count(row_id) FILTER (text IS NULL) AS null_rows,
       count(*) FILTER (text = '') AS blank_rows,
       count(*) FILTER (text <> '') AS filled_rows,
       count(DISTINCT nullif(text, '')) AS distinct_values,
       max(length(nullif(text, '')))::INT AS max_length,
       top_value, top_rows
FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM product_export)
LEFT JOIN cells USING (column_name)
LEFT JOIN most_frequent USING (column_name)
GROUP BY ALL
