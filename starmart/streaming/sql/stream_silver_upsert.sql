SELECT code, edit_id, product_name_clean, product_name, product_name_fr, brands, categories_tags, countries_tags,
       nutriscore_grade, nova_group, ecoscore_grade, last_modified_t,
       energy_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g, proteins_100g, fiber_100g, sodium_100g,
       completeness_score, quality_issues_json
FROM ${latest_edits}
