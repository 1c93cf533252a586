WITH edited AS ${latest_edits}, products AS (
    SELECT country_code, nutriscore_grade FROM edited
    UNION ALL
    SELECT country_code, nutriscore_grade
    FROM mart_product JOIN mart_country USING (country_id) ANTI JOIN edited ON code = product_code
)
SELECT *, count(*) AS total FROM products WHERE country_code IS NOT NULL GROUP BY ALL
