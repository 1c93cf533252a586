WITH valid_versions AS (
    SELECT DISTINCT ON (code) * FROM product_versions
    WHERE coalesce(effective_from <= DATE '2022-01-01', true) AND coalesce(DATE '2022-01-01' < effective_to, true)
    ORDER BY effective_from DESC NULLS LAST, product_sk DESC
), latest_facts AS (
    SELECT DISTINCT ON (code) code, f.* EXCLUDE (product_sk)
    FROM ${dated_facts} f JOIN product_versions USING (product_sk)
    WHERE date_value <= DATE '2022-01-01'
    ORDER BY date_value DESC, fact_id DESC
)
SELECT code, product_sk, product_name, brand_sk, primary_category_sk, country_sk,
       fact_id, date_value AS snapshot_date, energy_100g, sugars_100g, salt_100g, nutriscore_grade
FROM valid_versions LEFT JOIN latest_facts USING (code)
