WITH offered AS (
    SELECT *, 'export' AS origin, row_id AS origin_id FROM ${silver}
    UNION ALL BY NAME
    SELECT *, 'edit' AS origin, edit_id AS origin_id FROM ${latest_edits}
)
SELECT code, origin, origin_id, product_name_clean,
       product_name, product_name_fr, brands, categories_tags, countries_tags,
       nutriscore_grade, nova_group, ecoscore_grade, last_modified_t,
       energy_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g, proteins_100g, fiber_100g, sodium_100g
FROM offered
QUALIFY row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, origin = 'edit' DESC) = 1
