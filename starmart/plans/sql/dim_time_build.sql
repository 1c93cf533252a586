SELECT date_value, row_number() OVER (ORDER BY date_value) AS time_id,
       year(date_value)::INT AS year, month(date_value)::INT AS month,
       day(date_value)::INT AS day, week(date_value)::INT AS week
FROM ${silver}
WHERE date_value IS NOT NULL
GROUP BY date_value
