WITH RECURSIVE signed AS MATERIALIZED (
    SELECT code, unnest(['code:' || nullif(ltrim(code, '0'), ''),
                         'name:' || brand_key || '/' || nullif(${ascii_key}, '')]) AS signature
    FROM (SELECT *, product_name_clean AS text FROM ${silver})
), reachable (code, other) AS (
    SELECT code, code FROM signed
    UNION
    SELECT r.code, far.code
    FROM reachable r JOIN signed near ON near.code = r.other JOIN signed far ON far.signature = near.signature
)
SELECT code, min(other) AS cluster_code, count(*) AS cluster_size
FROM reachable
GROUP BY code
HAVING count(*) > 1
