SELECT code, brand_key, country_code, category_code, date_value
FROM ${silver}
