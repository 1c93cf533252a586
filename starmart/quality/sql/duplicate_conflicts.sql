-- A value is wrapped in a list so that null counts as a value.
WITH newest AS (
    SELECT * FROM ${cleaned_export}
    WHERE is_usable
    QUALIFY rank() OVER (PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST) = 1
)
SELECT code, last_modified_t, count(*) AS tied_rows,
       concat_ws(',',
           CASE WHEN count(DISTINCT [brands]) > 1 THEN 'brands' END,
           CASE WHEN count(DISTINCT [categories_tags]) > 1 THEN 'categories_tags' END,
           CASE WHEN count(DISTINCT [countries_tags]) > 1 THEN 'countries_tags' END,
           CASE WHEN count(DISTINCT [ecoscore_grade]) > 1 THEN 'ecoscore_grade' END,
           CASE WHEN count(DISTINCT [energy_100g]) > 1 THEN 'energy_100g' END,
           CASE WHEN count(DISTINCT [fat_100g]) > 1 THEN 'fat_100g' END,
           CASE WHEN count(DISTINCT [fiber_100g]) > 1 THEN 'fiber_100g' END,
           CASE WHEN count(DISTINCT [nova_group]) > 1 THEN 'nova_group' END,
           CASE WHEN count(DISTINCT [nutriscore_grade]) > 1 THEN 'nutriscore_grade' END,
           CASE WHEN count(DISTINCT [product_name]) > 1 THEN 'product_name' END,
           CASE WHEN count(DISTINCT [product_name_fr]) > 1 THEN 'product_name_fr' END,
           CASE WHEN count(DISTINCT [proteins_100g]) > 1 THEN 'proteins_100g' END,
           CASE WHEN count(DISTINCT [salt_100g]) > 1 THEN 'salt_100g' END,
           CASE WHEN count(DISTINCT [saturated_fat_100g]) > 1 THEN 'saturated_fat_100g' END,
           CASE WHEN count(DISTINCT [sodium_100g]) > 1 THEN 'sodium_100g' END,
           CASE WHEN count(DISTINCT [sugars_100g]) > 1 THEN 'sugars_100g' END) AS conflicting_columns
FROM newest
GROUP BY code, last_modified_t
HAVING conflicting_columns <> ''
