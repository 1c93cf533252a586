WITH products AS ${silver}, loaded AS ${loaded_products}, counts (table_name, rows_before, members, linked_products) AS (
    SELECT 'dim_brand', (SELECT count(*) FROM mart_brand), count(DISTINCT brand_member_key), count(brand_key) FROM loaded
    UNION ALL
    SELECT 'dim_country', (SELECT count(*) FROM mart_country), count(DISTINCT country_code), count(country_code) FROM loaded
    UNION ALL
    SELECT 'dim_category', (SELECT count(*) FROM mart_category), count(DISTINCT category_code), count(category_code) FROM loaded
    UNION ALL
    SELECT 'dim_time', (SELECT count(*) FROM mart_time), count(DISTINCT date_value), count(date_value) FROM loaded
    UNION ALL
    SELECT 'dim_product', (SELECT count(*) FROM mart_product), count(*), NULL FROM loaded
)
SELECT table_name, rows_before, members AS rows_after, members AS distinct_keys, linked_products
FROM counts
