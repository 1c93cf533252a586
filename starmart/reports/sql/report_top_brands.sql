SELECT brand_name, count(*) AS nb_products
FROM mart_product JOIN mart_brand USING (brand_id)
GROUP BY ALL
ORDER BY nb_products DESC, brand_name NULLS LAST
LIMIT 10
