WITH chained AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY code ORDER BY effective_from NULLS LAST, product_sk) AS next_from
    FROM product_versions
)
SELECT product_sk, 'no_start' AS issue, code FROM chained WHERE effective_from IS NULL
UNION ALL SELECT product_sk, 'reversed', code FROM chained WHERE effective_to < effective_from
UNION ALL SELECT product_sk, 'gap', code FROM chained WHERE effective_to < next_from
UNION ALL SELECT product_sk, 'overlap', code FROM chained WHERE coalesce(effective_to, DATE 'infinity') > next_from
UNION ALL SELECT product_sk, 'wrong_flag', code FROM chained WHERE is_current = (effective_to IS NOT NULL)
