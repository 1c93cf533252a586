WITH RECURSIVE steps AS (
    SELECT tag_key, lag(tag_key) OVER in_list AS choice, lead(tag_key) OVER in_list IS NULL AS is_last
    FROM ${product_tag_bridge}
    WHERE tag_type = 'category'
    WINDOW in_list AS (PARTITION BY code ORDER BY tag_position)
), nodes AS MATERIALIZED (
    SELECT tag_key AS category_code, first(choice ORDER BY votes DESC, choice NULLS FIRST) AS parent_code,
           sum(endings)::BIGINT AS own_products
    FROM (SELECT tag_key, choice, count(*) AS votes, count(*) FILTER (is_last) AS endings FROM steps GROUP BY ALL)
    GROUP BY tag_key
), paths AS (
    SELECT category_code, [category_code] AS lineage, own_products FROM nodes WHERE parent_code IS NULL
    UNION ALL
    SELECT n.category_code, list_append(p.lineage, n.category_code), n.own_products
    FROM paths p JOIN nodes n ON n.parent_code = p.category_code
), subtrees AS (
    SELECT category_code, sum(own_products)::BIGINT AS subtree_products
    FROM (SELECT unnest(lineage) AS category_code, own_products FROM paths) GROUP BY category_code
)
SELECT category_code, parent_code, lineage[1] AS root_code, (len(lineage) - 1)::INT AS depth,
       nodes.own_products, subtree_products
FROM nodes LEFT JOIN paths USING (category_code) LEFT JOIN subtrees USING (category_code)
