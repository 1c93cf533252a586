SELECT category_code, row_number() OVER (ORDER BY category_code) AS category_id
FROM ${silver}
WHERE category_code IS NOT NULL
GROUP BY category_code
