-- The stored versions after merging "incoming" on 2025-01-01, without the ids of new versions.
WITH unchanged AS (
    SELECT v.code, v.product_sk
    FROM (SELECT DISTINCT ON (code) * FROM product_versions WHERE is_current ORDER BY product_sk DESC) v
    JOIN incoming i ON i.code = v.code
        AND i.product_name IS NOT DISTINCT FROM v.product_name
        AND i.brand_sk IS NOT DISTINCT FROM v.brand_sk
        AND i.primary_category_sk IS NOT DISTINCT FROM v.primary_category_sk
        AND i.country_sk IS NOT DISTINCT FROM v.country_sk
), judged AS (
    SELECT *, is_current AND code IN (SELECT code FROM incoming)
                  AND product_sk NOT IN (SELECT product_sk FROM unchanged) AS closes
    FROM product_versions
)
SELECT code, product_sk AS stored_sk, product_name, brand_sk, primary_category_sk, country_sk, effective_from,
       if(closes, DATE '2025-01-01', effective_to) AS effective_to, is_current AND NOT closes AS is_current
FROM judged
UNION ALL
SELECT code, NULL, product_name, brand_sk, primary_category_sk, country_sk, DATE '2025-01-01', NULL, true
FROM incoming ANTI JOIN unchanged USING (code)
