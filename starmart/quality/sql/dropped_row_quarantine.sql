SELECT r.row_id, r.code,
       CASE WHEN r.code IS NULL THEN 'no_code'
            WHEN NOT r.is_usable THEN 'empty'
            WHEN r.last_modified_t IS NOT DISTINCT FROM s.last_modified_t THEN 'tied'
            ELSE 'older' END AS reason,
       s.row_id AS kept_row_id
FROM ${cleaned_export} r LEFT JOIN ${silver} s ON s.code = r.code
WHERE r.row_id IS DISTINCT FROM s.row_id
