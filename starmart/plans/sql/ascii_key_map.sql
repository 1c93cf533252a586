SELECT text AS brands, ${ascii_key} AS ascii_key
FROM (SELECT DISTINCT brands AS text FROM product_export WHERE brands IS NOT NULL)
