-- Without input_path, which depends on where the data lies.
SELECT (SELECT count(*) FROM product_export) AS bronze_count,
       count(*) AS silver_count,
       count(*) - count(DISTINCT code) AS duplicates_after_dedup,
       avg(completeness_score) AS avg_completeness_score,
       count(*) FILTER (sugars_out_of_bounds) AS sugars_out_of_bounds,
       count(*) FILTER (salt_out_of_bounds) AS salt_out_of_bounds,
       count(*) FILTER (salt_sodium_inconsistent) AS salt_sodium_inconsistent
FROM ${silver}
