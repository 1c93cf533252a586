SELECT published_at::DATE AS published_date,
       count(*) AS edits,
       count(*) FILTER (is_usable) AS usable_edits,
       count(*) FILTER (is_usable AND floor(epoch(published_at))::HUGEINT - last_modified_t > 86400) AS late_edits,
       avg(completeness_score) FILTER (is_usable) AS avg_completeness_score,
       count(*) FILTER (is_usable AND sugars_out_of_bounds) AS sugars_out_of_bounds,
       count(*) FILTER (is_usable AND salt_out_of_bounds) AS salt_out_of_bounds,
       count(*) FILTER (is_usable AND salt_sodium_inconsistent) AS salt_sodium_inconsistent
FROM ${cleaned_edits}
GROUP BY published_date
