WITH memberships AS (
    SELECT unnest(['brand', 'country', 'category']) AS dimension,
           unnest([brand_key, country_code, category_code]) AS member_key, completeness_score, is_anomalous
    FROM ${silver}
)
SELECT dimension, member_key, count(*) AS products, avg(completeness_score) AS avg_completeness,
       count(*) FILTER (completeness_score = 1) AS complete_products, count(*) FILTER (is_anomalous) AS anomalous_products
FROM memberships
GROUP BY ALL
