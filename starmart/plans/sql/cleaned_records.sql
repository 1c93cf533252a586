-- The rows of "records" typed and cleaned, with their natural keys and quality. None is dropped.
WITH stripped AS (
    SELECT * REPLACE (
        nullif(trim(code, ' '), '') AS code,
        nullif(trim(product_name, ' '), '') AS product_name,
        nullif(trim(product_name_fr, ' '), '') AS product_name_fr,
        nullif(trim(brands, ' '), '') AS brands,
        nullif(trim(categories_tags, ' '), '') AS categories_tags,
        nullif(trim(countries_tags, ' '), '') AS countries_tags,
        nullif(trim(nutriscore_grade, ' '), '') AS nutriscore_grade,
        nullif(trim(ecoscore_grade, ' '), '') AS ecoscore_grade)
    FROM ${typed_records}
), measured AS (
    SELECT *,
           coalesce(product_name_fr, product_name) AS product_name_clean,
           list_transform(
               [brands, brands[:255], split_part(countries_tags, ',', 1), split_part(categories_tags, ',', 1)],
               lambda text: ${ascii_key}) AS keys,
           (product_name_clean IS NOT NULL)::INT AS has_name,
           (brands IS NOT NULL)::INT AS has_brand,
           (categories_tags IS NOT NULL)::INT AS has_category,
           (countries_tags IS NOT NULL)::INT AS has_country,
           (coalesce(energy_100g, sugars_100g, salt_100g) IS NOT NULL)::INT AS has_nutrients,
           CASE WHEN sodium_100g > 0 THEN salt_100g / (sodium_100g * 2.5) END AS salt_sodium_ratio
    FROM stripped
)
SELECT * EXCLUDE (keys),
       CASE WHEN length(keys[1]) > 1 THEN keys[1][:255] END AS brand_key,
       CASE WHEN length(keys[2]) > 1 THEN keys[2][:255] END AS brand_member_key,
       nullif(regexp_extract(replace(keys[3], ' ', '')[:64], '^[a-z]{2}:[a-z0-9-]+$'), '') AS country_code,
       CASE WHEN length(replace(keys[4], ' ', '')) > 3 THEN replace(keys[4], ' ', '')[:255] END AS category_code,
       CASE WHEN last_modified_t >= epoch(DATE '1000-01-01') AND last_modified_t < epoch(DATE '10000-01-01')
            THEN make_timestamp(last_modified_t * 1000000)::DATE END AS date_value,
       (has_name + has_brand + has_category + has_country + has_nutrients) / 5 AS completeness_score,
       coalesce(sugars_100g < 0 OR sugars_100g > 100, false) AS sugars_out_of_bounds,
       coalesce(salt_100g < 0 OR salt_100g > 25, false) AS salt_out_of_bounds,
       coalesce(salt_sodium_ratio < 0.8 OR salt_sodium_ratio > 1.2, false) AS salt_sodium_inconsistent,
       sugars_out_of_bounds OR salt_out_of_bounds OR salt_sodium_inconsistent AS is_anomalous,
       '{"anomaly":' || is_anomalous || '}' AS quality_issues_json,
       code IS NOT NULL AND completeness_score > 0 AS is_usable
FROM measured
