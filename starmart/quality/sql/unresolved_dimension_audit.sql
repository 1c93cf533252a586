WITH offered AS (
    SELECT unnest(['brand', 'country', 'category', 'time']) AS dimension,
           unnest([brands, countries_tags, categories_tags, last_modified_t::VARCHAR]) AS source,
           unnest([brand_key, country_code, category_code, date_value::VARCHAR]) AS natural_key
    FROM ${silver}
)
SELECT dimension,
       CASE WHEN source IS NULL THEN 'missing' WHEN natural_key IS NULL THEN 'rejected'
            WHEN is_stored THEN 'resolved' ELSE 'not_stored' END AS outcome,
       count(*) AS products, count(DISTINCT natural_key) AS distinct_keys
FROM offered
LEFT JOIN (SELECT DISTINCT dimension, natural_key, true AS is_stored FROM ${stored_members}) USING (dimension, natural_key)
GROUP BY ALL
