WITH checked AS ${cleaned_export}
SELECT 'product_code' AS column_name, count(*) AS rows_checked, count(*) - count(code) AS null_rows,
       min(row_id) FILTER (code IS NULL) AS first_row_id
FROM checked
UNION ALL
SELECT 'brand_key', count(*), count(*) - count(brand_key), min(row_id) FILTER (brand_key IS NULL) FROM checked
UNION ALL
SELECT 'country_code', count(*), count(*) - count(country_code), min(row_id) FILTER (country_code IS NULL) FROM checked
UNION ALL
SELECT 'category_code', count(*), count(*) - count(category_code), min(row_id) FILTER (category_code IS NULL) FROM checked
UNION ALL
SELECT 'date_value', count(*), count(*) - count(date_value), min(row_id) FILTER (date_value IS NULL) FROM checked
