WITH records AS ${file_records}
SELECT file_name, code, product_name, product_name_fr, brands, categories_tags, countries_tags,
       nutriscore_grade, nova_group, ecoscore_grade, last_modified_t,
       energy_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g, proteins_100g, fiber_100g, sodium_100g
FROM ${typed_records}
