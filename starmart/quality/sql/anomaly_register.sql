WITH products AS ${silver}, fired (code, rule_name, row_id, observed, low, high) AS (
    SELECT code, 'sugars_out_of_bounds', row_id, sugars_100g, 0, 100 FROM products WHERE sugars_out_of_bounds
    UNION ALL
    SELECT code, 'salt_out_of_bounds', row_id, salt_100g, 0, 25 FROM products WHERE salt_out_of_bounds
    UNION ALL
    SELECT code, 'salt_sodium_inconsistent', row_id, salt_sodium_ratio, 0.8, 1.2 FROM products WHERE salt_sodium_inconsistent
)
SELECT code, rule_name, row_id, observed,
       if(observed < low, 'below', 'above') AS side, if(observed < low, low, high)::DOUBLE AS limit_value
FROM fired
