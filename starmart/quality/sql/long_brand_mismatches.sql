SELECT code, length(brands)::INT AS brand_length, brand_key AS product_key, brand_member_key AS member_key
FROM ${silver}
WHERE brand_key IS DISTINCT FROM brand_member_key
