WITH months AS (
    SELECT DISTINCT date_value AS month_start FROM mart_time WHERE day(date_value) = 1
), valid_versions AS (
    SELECT DISTINCT ON (month_start, code) month_start, code, primary_category_sk AS category_id
    FROM months JOIN product_versions
        ON coalesce(effective_from <= month_start, true) AND coalesce(month_start < effective_to, true)
    ORDER BY effective_from DESC NULLS LAST, product_sk DESC
), latest_facts AS (
    SELECT DISTINCT ON (month_start, code) month_start, code, sugars_100g, salt_100g, fat_100g
    FROM ${dated_facts} f JOIN product_versions USING (product_sk) JOIN months ON date_value <= month_start
    ORDER BY date_value DESC, fact_id DESC
)
SELECT month_start, category_code, count(*) AS products,
       avg(sugars_100g) FILTER (sugars_100g BETWEEN 0 AND 100) AS avg_sugars,
       avg(salt_100g) FILTER (salt_100g BETWEEN 0 AND 25) AS avg_salt,
       avg(fat_100g) FILTER (fat_100g BETWEEN 0 AND 100) AS avg_fat
FROM valid_versions JOIN latest_facts USING (month_start, code) JOIN mart_category USING (category_id)
GROUP BY ALL
