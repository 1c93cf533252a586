WITH records AS (SELECT DISTINCT * FROM product_edits)
SELECT * FROM ${cleaned_records}
