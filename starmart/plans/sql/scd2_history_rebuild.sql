WITH daily AS (
    SELECT code, product_name_clean AS product_name, brand_key, category_code, country_code, date_value,
           [product_name_clean, brand_key, category_code, country_code] AS state
    FROM ${cleaned_edits}
    WHERE is_usable AND date_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code, date_value ORDER BY last_modified_t DESC, edit_id DESC) = 1
), openers AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY code ORDER BY date_value)
)
SELECT code, (row_number() OVER by_day)::INT AS version_no, product_name, brand_key, category_code, country_code,
       date_value AS effective_from, lead(date_value) OVER by_day AS effective_to, effective_to IS NULL AS is_current
FROM openers
WINDOW by_day AS (PARTITION BY code ORDER BY date_value)
