SELECT country_code, row_number() OVER (ORDER BY country_code) AS country_id
FROM ${silver}
WHERE country_code IS NOT NULL
GROUP BY country_code
