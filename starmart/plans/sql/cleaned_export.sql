WITH records AS (SELECT * FROM product_export)
SELECT * FROM ${cleaned_records}
