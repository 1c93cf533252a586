WITH placed AS (
    SELECT f.fact_id, own.code, f.date_value, f.product_sk AS stored_sk, v.product_sk AS valid_sk
    FROM ${dated_facts} f
    JOIN product_versions own ON own.product_sk = f.product_sk
    LEFT JOIN product_versions v ON v.code = own.code
        AND coalesce(v.effective_from <= f.date_value, true) AND coalesce(f.date_value < v.effective_to, true)
    QUALIFY row_number() OVER (PARTITION BY f.fact_id ORDER BY v.effective_from DESC NULLS LAST, v.product_sk DESC) = 1
)
SELECT * FROM placed WHERE stored_sk IS DISTINCT FROM valid_sk
