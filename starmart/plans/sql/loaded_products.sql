-- The rows of "products" as a mart built from them shows them: a brand key that is no member's is lost.
SELECT * REPLACE (
           product_name_clean AS product_name,
           CASE WHEN brand_key IN (SELECT brand_member_key FROM products) THEN brand_key END AS brand_key),
       code AS product_code
FROM products
