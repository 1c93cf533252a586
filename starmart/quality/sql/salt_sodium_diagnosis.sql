WITH possible AS (
    SELECT product_code, salt_100g AS salt, sodium_100g AS sodium,
           CASE WHEN sodium > 0 THEN salt / (sodium * 2.5) END AS ratio
    FROM mart_product
    WHERE coalesce(isfinite(salt) AND salt >= 0, true) AND coalesce(isfinite(sodium) AND sodium >= 0, true)
)
SELECT product_code,
       CASE WHEN salt IS NULL THEN 'salt_missing'
            WHEN sodium IS NULL THEN 'sodium_missing'
            WHEN ratio BETWEEN 0.0008 AND 0.0012 THEN 'sodium_in_mg'
            WHEN ratio BETWEEN 800 AND 1200 THEN 'salt_in_mg'
            WHEN ratio BETWEEN 0.128 AND 0.192 THEN 'swapped'
            ELSE 'unexplained' END AS diagnosis,
       CASE diagnosis WHEN 'salt_missing' THEN sodium * 2.5 WHEN 'salt_in_mg' THEN salt / 1000
                      WHEN 'swapped' THEN sodium WHEN 'unexplained' THEN NULL ELSE salt END AS proposed_salt,
       CASE diagnosis WHEN 'sodium_missing' THEN salt / 2.5 WHEN 'sodium_in_mg' THEN sodium / 1000
                      WHEN 'swapped' THEN salt WHEN 'unexplained' THEN NULL ELSE sodium END AS proposed_sodium
FROM possible
WHERE (salt IS NULL) <> (sodium IS NULL) OR ratio < 0.8 OR ratio > 1.2
