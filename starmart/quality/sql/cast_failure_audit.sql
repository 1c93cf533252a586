WITH records AS (SELECT row_id, COLUMNS('last_modified_t|_100g') FROM product_export),
     texts AS (UNPIVOT records ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE text),
     numbers AS (UNPIVOT ${typed_records} ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE number)
SELECT column_name, trim(text, ' ') AS raw_value, count(*) AS row_count, min(row_id) AS first_row_id
FROM texts ANTI JOIN numbers USING (row_id, column_name)
WHERE raw_value <> ''
GROUP BY ALL
