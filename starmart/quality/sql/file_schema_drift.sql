WITH wanted AS (
    SELECT *, unnest([
        'code', 'product_name', 'product_name_fr', 'brands', 'categories_tags', 'countries_tags',
        'nutriscore_grade', 'nova_group', 'ecoscore_grade', 'last_modified_t', 'energy_100g', 'fat_100g',
        'saturated-fat_100g', 'sugars_100g', 'salt_100g', 'proteins_100g', 'fiber_100g', 'sodium_100g']) AS column_name
    FROM ${split_lines}
), placed AS (
    SELECT *, list_position(header, column_name) AS exact,
           CASE WHEN column_name = 'countries_tags' THEN list_position(header, 'countries') END AS fallback
    FROM wanted
)
SELECT file_name, column_name,
       CASE WHEN exact IS NOT NULL THEN 'exact' WHEN fallback IS NOT NULL THEN 'fallback' ELSE 'missing' END AS resolution,
       coalesce(exact, fallback)::INT AS header_position,
       count(*) FILTER (NOT is_header) AS record_count,
       count(fields[coalesce(exact, fallback)]) FILTER (NOT is_header) AS filled_count
FROM placed
GROUP BY ALL
