WITH offers AS (
    SELECT brand_key AS brand, country_code AS country, category_code AS category, date_value::VARCHAR AS time
    FROM ${latest_edits}
), released (release_no, name, natural_key) AS (
    SELECT unnest([1, 2]), dimension, natural_key FROM ${stored_members}
    UNION ALL SELECT 2, dimension, natural_key FROM ${new_members}
    UNION ALL SELECT 1, 'product', product_code FROM mart_product
    UNION ALL SELECT 2, 'product', product_code FROM ${product_upsert}
), layouts (name, column_names) AS (VALUES
    ('brand', 'brand_id,brand_key,brand_name'),
    ('country', 'country_code,country_id'),
    ('category', 'category_code,category_id'),
    ('time', 'date_value,day,month,time_id,week,year'),
    ('product', 'brand_id,category_id,completeness_score,country_id,ecoscore_grade,energy_100g,fat_100g,fiber_100g,'
        || 'nova_group,nutriscore_grade,product_code,product_id,product_name,proteins_100g,quality_issues_json,'
        || 'salt_100g,saturated_fat_100g,sodium_100g,sugars_100g,time_id')
)
SELECT release_no, 'dim_' || name AS table_name, count(natural_key) AS row_count, count(natural_key) AS distinct_ids,
       count(DISTINCT natural_key) AS distinct_keys, column_names
FROM (SELECT unnest([1, 2]) AS release_no, * FROM layouts) LEFT JOIN released USING (release_no, name)
GROUP BY ALL
