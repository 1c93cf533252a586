-- A member that is not stored yet stands in as the id 0.5, which equals no stored id.
WITH products AS ${silver}, incoming AS (
    SELECT code, g.product_name,
           coalesce(brand_id, CASE WHEN brand_key IN (SELECT brand_member_key FROM products) THEN 0.5 END) AS brand_sk,
           coalesce(category_id, CASE WHEN category_code IS NOT NULL THEN 0.5 END) AS primary_category_sk,
           coalesce(country_id, CASE WHEN country_code IS NOT NULL THEN 0.5 END) AS country_sk
    FROM products JOIN ${gold_product} g ON g.product_code = products.code
), versions AS ${merged_versions}, new_facts AS (
    SELECT 1 FROM products p
    JOIN versions v ON v.code = p.code AND v.is_current
    ANTI JOIN ${dated_facts} f ON f.product_sk = v.stored_sk AND f.date_value = p.date_value
    WHERE p.date_value IS NOT NULL
), counts (table_name, rows_before, rows_after, rows_closed) AS (
    SELECT 'mart_' || dimension, count(stored_id), count(member_id), 0
    FROM (VALUES ('brand'), ('country'), ('category'), ('time')) dimensions (dimension)
    LEFT JOIN ${dim_append_new} USING (dimension)
    GROUP BY dimension
    UNION ALL
    SELECT 'product_versions', count(stored_sk), count(*),
           count(*) FILTER (NOT is_current) - (SELECT count(*) FROM product_versions WHERE NOT is_current)
    FROM versions
    UNION ALL
    SELECT 'nutrition_snapshots', count(*), count(*) + (SELECT count(*) FROM new_facts), 0 FROM nutrition_snapshots
)
SELECT table_name, rows_before, rows_after, rows_after - rows_before AS rows_added, rows_closed
FROM counts
