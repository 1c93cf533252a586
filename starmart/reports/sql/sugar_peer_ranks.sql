SELECT product_code, sugars_100g,
       CASE WHEN category_id IS NOT NULL THEN rank() OVER (PARTITION BY category_id ORDER BY sugars_100g DESC) END AS category_rank,
       CASE WHEN category_id IS NOT NULL THEN count(*) OVER (PARTITION BY category_id) END AS category_products,
       CASE WHEN category_id IS NOT NULL THEN avg(sugars_100g) OVER (PARTITION BY category_id) END AS category_avg_sugars,
       CASE WHEN brand_id IS NOT NULL THEN rank() OVER (PARTITION BY brand_id ORDER BY sugars_100g DESC) END AS brand_rank,
       CASE WHEN brand_id IS NOT NULL THEN count(*) OVER (PARTITION BY brand_id) END AS brand_products,
       CASE WHEN brand_id IS NOT NULL THEN avg(sugars_100g) OVER (PARTITION BY brand_id) END AS brand_avg_sugars
FROM mart_product
WHERE sugars_100g BETWEEN 0 AND 100 AND NOT isnan(sugars_100g)
