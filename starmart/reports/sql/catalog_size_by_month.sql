SELECT date_value AS month_start, country_code, count(DISTINCT code) AS products, count(DISTINCT brand_sk) AS brands
FROM product_versions
JOIN mart_country ON country_id = country_sk
JOIN mart_time ON date_value >= coalesce(effective_from, DATE '-infinity') AND date_value < coalesce(effective_to, DATE 'infinity')
WHERE day(date_value) = 1
GROUP BY ALL
