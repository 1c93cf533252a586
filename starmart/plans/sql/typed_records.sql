-- The rows of "records" with the time and the nutrients as numbers.
SELECT COLUMNS(lambda name: name <> 'last_modified_t' AND name NOT LIKE '%_100g'),
       TRY_CAST(regexp_extract(last_modified_t, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS last_modified_t,
       TRY_CAST(regexp_extract(
           COLUMNS('.*_100g'),
           '(?i)^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|[+-]?inf|[+-]?infinity|nan)[\s\v]*$', 1) AS DOUBLE) AS "\0"
FROM records
