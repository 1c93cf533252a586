SELECT file_name, line_no,
       fields[list_position(header, 'code')] AS code,
       fields[list_position(header, 'product_name')] AS product_name,
       fields[list_position(header, 'product_name_fr')] AS product_name_fr,
       fields[list_position(header, 'brands')] AS brands,
       fields[list_position(header, 'categories_tags')] AS categories_tags,
       fields[coalesce(list_position(header, 'countries_tags'), list_position(header, 'countries'))] AS countries_tags,
       fields[list_position(header, 'nutriscore_grade')] AS nutriscore_grade,
       fields[list_position(header, 'nova_group')] AS nova_group,
       fields[list_position(header, 'ecoscore_grade')] AS ecoscore_grade,
       fields[list_position(header, 'last_modified_t')] AS last_modified_t,
       fields[list_position(header, 'energy_100g')] AS energy_100g,
       fields[list_position(header, 'fat_100g')] AS fat_100g,
       fields[list_position(header, 'saturated-fat_100g')] AS saturated_fat_100g,
       fields[list_position(header, 'sugars_100g')] AS sugars_100g,
       fields[list_position(header, 'salt_100g')] AS salt_100g,
       fields[list_position(header, 'proteins_100g')] AS proteins_100g,
       fields[list_position(header, 'fiber_100g')] AS fiber_100g,
       fields[list_position(header, 'sodium_100g')] AS sodium_100g
FROM ${split_lines}
WHERE NOT is_header
