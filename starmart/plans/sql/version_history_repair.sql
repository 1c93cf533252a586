WITH ended AS (
    SELECT *, if(effective_from IS NULL, effective_to, coalesce(
               lead(effective_from) OVER in_order, if(effective_to < effective_from, effective_from, effective_to)
           )) AS new_end,
           row_number() OVER in_order AS place
    FROM product_versions
    WINDOW in_order AS (PARTITION BY code ORDER BY effective_from NULLS FIRST, product_sk)
), flagged AS (
    SELECT *, place IS NOT DISTINCT FROM max(place) FILTER (new_end IS NULL) OVER (PARTITION BY code) AS new_flag
    FROM ended
)
SELECT product_sk, code, effective_from, new_end AS effective_to, new_flag AS is_current,
       new_end IS DISTINCT FROM flagged.effective_to OR new_flag IS DISTINCT FROM flagged.is_current AS changed
FROM flagged
