WITH counted AS (
    SELECT country_code, brand_id, brand_key, brand_name, count(*) AS nb_products
    FROM mart_product JOIN mart_brand USING (brand_id) JOIN mart_country USING (country_id)
    GROUP BY ALL
)
SELECT country_code,
       (row_number() OVER (PARTITION BY country_code ORDER BY nb_products DESC, brand_key, brand_id))::INT AS brand_rank,
       brand_key, brand_name, nb_products, nb_products / sum(nb_products) OVER (PARTITION BY country_code) AS share
FROM counted
QUALIFY brand_rank <= 10
