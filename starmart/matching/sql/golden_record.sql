WITH ranked AS (
    SELECT code, product_name, product_name_fr, brands, categories_tags, countries_tags,
           nutriscore_grade, nova_group, ecoscore_grade, last_modified_t,
           energy_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g, proteins_100g, fiber_100g, sodium_100g,
           row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, row_id DESC) AS place
    FROM ${cleaned_export}
    WHERE is_usable
), first_filled AS (
    SELECT code, min(if(COLUMNS(* EXCLUDE (code, place)) IS NULL, NULL, place)) FROM ranked GROUP BY code
), combined AS (
    SELECT code, any_value(COLUMNS(* EXCLUDE (code, place)) ORDER BY place), count(*) AS record_count
    FROM ranked GROUP BY code
)
SELECT * FROM combined
JOIN (SELECT code, len(list_filter([*COLUMNS(* EXCLUDE (code))], lambda place: place > 1))::INT AS recovered_fields
      FROM first_filled) USING (code)
