WITH RECURSIVE members AS (
    SELECT brand_member_key AS brand_key, count(*) AS products FROM ${silver} WHERE brand_member_key IS NOT NULL GROUP BY 1
), links AS MATERIALIZED (
    SELECT unnest([brand_key_a, brand_key_b]) AS near, unnest([brand_key_b, brand_key_a]) AS far
    FROM ${brand_near_duplicates}
), reachable (brand_key, other) AS (
    SELECT brand_key, brand_key FROM members
    UNION
    SELECT brand_key, far FROM reachable JOIN links ON near = other
)
SELECT m.brand_key, m.products, first(o.brand_key ORDER BY o.products DESC, o.brand_key) AS main_key,
       count(*) AS cluster_keys, sum(o.products)::BIGINT AS cluster_products
FROM members m JOIN reachable r ON r.brand_key = m.brand_key JOIN members o ON o.brand_key = r.other
GROUP BY m.brand_key, m.products
