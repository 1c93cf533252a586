WITH unmatched (table_name, column_name, missing_id) AS (
    SELECT 'mart_product', 'brand_id', brand_id
    FROM mart_product ANTI JOIN mart_brand USING (brand_id)
    UNION ALL
    SELECT 'mart_product', 'country_id', country_id
    FROM mart_product ANTI JOIN mart_country USING (country_id)
    UNION ALL
    SELECT 'mart_product', 'category_id', category_id
    FROM mart_product ANTI JOIN mart_category USING (category_id)
    UNION ALL
    SELECT 'mart_product', 'time_id', time_id
    FROM mart_product ANTI JOIN mart_time USING (time_id)
    UNION ALL
    SELECT 'product_versions', 'brand_sk', brand_sk
    FROM product_versions ANTI JOIN mart_brand ON brand_id = brand_sk
    UNION ALL
    SELECT 'product_versions', 'country_sk', country_sk
    FROM product_versions ANTI JOIN mart_country ON country_id = country_sk
    UNION ALL
    SELECT 'product_versions', 'primary_category_sk', primary_category_sk
    FROM product_versions ANTI JOIN mart_category ON category_id = primary_category_sk
    UNION ALL
    SELECT 'nutrition_snapshots', 'product_sk', product_sk
    FROM nutrition_snapshots ANTI JOIN product_versions USING (product_sk)
    UNION ALL
    SELECT 'nutrition_snapshots', 'time_sk', time_sk
    FROM nutrition_snapshots ANTI JOIN mart_time ON time_id = time_sk
)
SELECT *, count(*) AS row_count FROM unmatched WHERE missing_id IS NOT NULL GROUP BY ALL
