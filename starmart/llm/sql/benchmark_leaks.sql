WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT text_no, is_item, id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT text_no, is_item, id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
),
items AS (SELECT *, count(*) OVER (PARTITION BY text_no) AS item_shingles FROM shingles WHERE is_item)
SELECT docs.id AS doc_id, items.id AS item_id, count(*) AS shared_shingles, item_shingles,
    count(*) / item_shingles AS containment
FROM shingles AS docs JOIN items USING (shingle)
WHERE NOT docs.is_item
GROUP BY docs.text_no, docs.id, items.text_no, items.id, item_shingles
HAVING containment >= 0.8
