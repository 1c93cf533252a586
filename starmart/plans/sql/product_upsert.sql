-- Without product_id, which for an inserted product is any unused number.
WITH old AS ${stored_products}, applied AS (
    SELECT e.* REPLACE (e.product_name_clean AS product_name), e.code AS product_code, old.product_id AS stored_id,
           if(old.product_id IS NULL, 'inserted', 'updated') AS action
    FROM ${latest_edits} e LEFT JOIN old ON old.product_code = e.code
    WHERE (e.date_value < old.date_value) IS NOT TRUE
), afterwards AS (
    SELECT * FROM applied
    UNION ALL BY NAME
    SELECT *, product_id AS stored_id, 'kept' AS action FROM old ANTI JOIN applied ON applied.stored_id = old.product_id
)
SELECT product_code, action, stored_id, product_name, brand_key, country_code, category_code, date_value,
       nutriscore_grade, ecoscore_grade, nova_group,
       energy_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g, proteins_100g, fiber_100g, sodium_100g
FROM afterwards
