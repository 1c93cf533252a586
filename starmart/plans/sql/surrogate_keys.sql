SELECT code AS product_code, row_number() OVER (ORDER BY code) AS product_id
FROM ${silver}
