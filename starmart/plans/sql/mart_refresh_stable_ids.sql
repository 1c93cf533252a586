-- Without product_id, which for an added product is any number that the table never held.
WITH exported AS (SELECT code AS product_code FROM ${silver}), old AS (
    SELECT product_code, product_id,
           product_code IN (FROM exported) AND product_id = min(product_id) OVER (PARTITION BY product_code) AS stays
    FROM mart_product
)
SELECT product_code, 0 AS added_in, if(stays, NULL, 1) AS removed_in, product_id AS stored_id FROM old
UNION ALL
SELECT product_code, 1, 2, NULL FROM exported ANTI JOIN mart_product USING (product_code)
UNION ALL
SELECT code, 3, NULL, NULL FROM ${silver_incremental_merge} WHERE code NOT IN (SELECT product_code FROM old WHERE stays)
