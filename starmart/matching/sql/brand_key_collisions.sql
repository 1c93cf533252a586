WITH spelled AS (SELECT brand_key, brands, count(*) AS uses FROM ${silver} WHERE brand_key IS NOT NULL GROUP BY ALL)
SELECT brand_key, count(*) AS spellings, sum(uses)::BIGINT AS products,
       first(brands ORDER BY uses DESC, brands) AS top_spelling, max(uses) AS top_products
FROM spelled
GROUP BY brand_key
HAVING count(*) > 1
