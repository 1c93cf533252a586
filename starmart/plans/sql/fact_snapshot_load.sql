-- Without fact_id, which is any unused number.
SELECT product_sk, date_value,
       energy_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g, proteins_100g, fiber_100g, sodium_100g,
       nutriscore_grade, nova_group, ecoscore_grade, completeness_score, quality_issues_json
FROM ${silver} s
JOIN (SELECT code, max(product_sk) AS product_sk FROM product_versions WHERE is_current GROUP BY code) v USING (code)
ANTI JOIN ${dated_facts} f USING (product_sk, date_value)
WHERE date_value IS NOT NULL
