SELECT brand_member_key AS brand_key,
       row_number() OVER (ORDER BY brand_member_key) AS brand_id,
       min(brands[:255]) AS brand_name
FROM ${silver}
WHERE brand_member_key IS NOT NULL
GROUP BY brand_member_key
