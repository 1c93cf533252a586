WITH amounts AS (
    SELECT product_code, nutrient, category_id, amount
    FROM (UNPIVOT mart_product ON sugars_100g, salt_100g, fat_100g INTO NAME nutrient VALUE amount)
    WHERE category_id IS NOT NULL AND amount BETWEEN 0 AND 100
), quartiles AS (
    SELECT category_id, nutrient,
           list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM amounts GROUP BY category_id, nutrient HAVING count(*) >= 20
)
SELECT product_code, nutrient, category_id, amount, q1, q3
FROM amounts JOIN quartiles USING (category_id, nutrient)
WHERE q1 - 3 * (q3 - q1) - amount > 0.000001 OR amount - (q3 + 3 * (q3 - q1)) > 0.000001
