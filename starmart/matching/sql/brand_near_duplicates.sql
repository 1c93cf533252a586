-- One change leaves either the first two or the last two of five or more characters as they are.
WITH keys AS (
    SELECT brand_key, unnest(['<' || left(brand_key, 2), '>' || right(brand_key, 2)]) AS kept_end
    FROM ${dim_brand_build} WHERE length(brand_key) >= 5
)
SELECT DISTINCT a.brand_key AS brand_key_a, b.brand_key AS brand_key_b,
       if(length(a.brand_key) = length(b.brand_key), 'replace', 'insert_delete') AS edit_type
FROM keys a JOIN keys b USING (kept_end)
WHERE a.brand_key < b.brand_key AND levenshtein(a.brand_key, b.brand_key) = 1
