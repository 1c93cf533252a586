WITH declared (table_name, required, widths, unique_columns, links) AS (VALUES
    ('mart_brand', ['brand_id', 'brand_key'], MAP {'brand_name': 255, 'brand_key': 255}, ['brand_id', 'brand_key'], []),
    ('mart_country', ['country_id', 'country_code'], MAP {'country_code': 64}, ['country_id', 'country_code'], []),
    ('mart_category', ['category_id', 'category_code'], MAP {'category_code': 255},
     ['category_id', 'category_code'], []),
    ('mart_time', ['time_id', 'date_value'], MAP {}, ['time_id', 'date_value'], []),
    ('mart_product', ['product_id', 'product_code'],
     MAP {'product_code': 64, 'nutriscore_grade': 16, 'ecoscore_grade': 16, 'nova_group': 16},
     ['product_id', 'product_code'], ['brand_id', 'country_id', 'category_id', 'time_id']),
    ('product_versions', ['product_sk', 'code', 'is_current'], MAP {'code': 64, 'product_name': 500},
     ['product_sk'], ['brand_sk', 'primary_category_sk', 'country_sk']),
    ('nutrition_snapshots', ['fact_id', 'product_sk', 'time_sk'],
     MAP {'nutriscore_grade': 10, 'ecoscore_grade': 10, 'nova_group': 10}, ['fact_id'], ['product_sk', 'time_sk'])
), stored AS (
    SELECT 'mart_brand' AS table_name, COLUMNS(*)::VARCHAR FROM mart_brand
    UNION ALL BY NAME SELECT 'mart_country' AS table_name, COLUMNS(*)::VARCHAR FROM mart_country
    UNION ALL BY NAME SELECT 'mart_category' AS table_name, COLUMNS(*)::VARCHAR FROM mart_category
    UNION ALL BY NAME SELECT 'mart_time' AS table_name, COLUMNS(*)::VARCHAR FROM mart_time
    UNION ALL BY NAME SELECT 'mart_product' AS table_name, COLUMNS(*)::VARCHAR FROM mart_product
    UNION ALL BY NAME SELECT 'product_versions' AS table_name, COLUMNS(*)::VARCHAR FROM product_versions
    UNION ALL BY NAME SELECT 'nutrition_snapshots' AS table_name, COLUMNS(*)::VARCHAR FROM nutrition_snapshots
), cells AS (
    SELECT table_name, column_name, cell, count(*) AS row_count
    FROM stored UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
    GROUP BY ALL
), constraints (table_name, constraint_type, column_name, width) AS (
    SELECT table_name, 'width', unnest(map_keys(widths)), unnest(map_values(widths)) FROM declared
    UNION ALL SELECT table_name, 'not_null', unnest(required), NULL FROM declared
    UNION ALL SELECT table_name, 'unique', unnest(unique_columns), NULL FROM declared
    UNION ALL SELECT table_name, 'foreign_key', unnest(links), NULL FROM declared
    UNION ALL SELECT 'product_versions', 'one_current', 'code', NULL
), violations AS (
    SELECT table_name, constraint_type, column_name, row_count
    FROM constraints JOIN cells USING (table_name, column_name)
    WHERE CASE constraint_type WHEN 'width' THEN length(cell) > width
                               WHEN 'not_null' THEN cell IS NULL
                               WHEN 'unique' THEN cell IS NOT NULL AND row_count > 1 END
    UNION ALL
    SELECT table_name, 'foreign_key', column_name, row_count FROM ${check_foreign_keys}
    UNION ALL
    SELECT 'product_versions', 'one_current', 'code', count(*)
    FROM product_versions WHERE is_current AND code IS NOT NULL GROUP BY code HAVING count(*) > 1
)
SELECT table_name, constraint_type, column_name, coalesce(sum(row_count), 0)::BIGINT AS violating_rows
FROM constraints LEFT JOIN violations USING (table_name, constraint_type, column_name)
GROUP BY ALL
