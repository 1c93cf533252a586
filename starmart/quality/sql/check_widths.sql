WITH measured AS (
    SELECT code,
           unnest(['code', 'product_name_clean', 'brands', 'nutriscore_grade', 'ecoscore_grade', 'nova_group']) AS column_name,
           unnest([64, 500, 255, 16, 16, 16]) AS max_length,
           length(unnest([code, product_name_clean, brands, nutriscore_grade, ecoscore_grade, nova_group]))::INT AS actual_length
    FROM ${silver}
)
SELECT * FROM measured WHERE actual_length > max_length
