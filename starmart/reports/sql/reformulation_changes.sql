WITH daily AS (
    SELECT DISTINCT ON (code, date_value) code, date_value, sugars_100g, salt_100g, fat_100g
    FROM ${dated_facts} JOIN product_versions USING (product_sk)
    ORDER BY fact_id DESC
)
SELECT code, nutrient, date_value AS snapshot_date, amount,
       lag(date_value) OVER by_day AS previous_date, lag(amount) OVER by_day AS previous_amount
FROM (UNPIVOT daily ON sugars_100g, salt_100g, fat_100g INTO NAME nutrient VALUE amount)
WHERE amount BETWEEN 0 AND 100
WINDOW by_day AS (PARTITION BY code, nutrient ORDER BY date_value)
QUALIFY abs(amount - previous_amount) > 0.1 * previous_amount + 0.000001
