WITH keys (check_name, code, product_sk, time_sk) AS (
    SELECT 'export_code', trim(code, ' '), NULL, NULL FROM product_export WHERE trim(code, ' ') <> ''
    UNION ALL SELECT 'current_version', code, NULL, NULL FROM product_versions WHERE is_current
    UNION ALL SELECT 'fact_grain', NULL, product_sk, time_sk FROM nutrition_snapshots
)
SELECT *, count(*) AS row_count FROM keys GROUP BY ALL HAVING count(*) > 1
