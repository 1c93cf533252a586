WITH votes AS (
    SELECT ${ascii_key} AS country_name, country_code, count(*) AS uses
    FROM (SELECT split_part(countries, ',', 1) AS text, country_code FROM ${cleaned_export})
    WHERE country_name <> '' AND country_code IS NOT NULL
    GROUP BY ALL
)
SELECT country_name, first(country_code ORDER BY uses DESC, country_code) AS country_code,
       max(uses) AS agreeing_rows, sum(uses)::BIGINT AS total_rows
FROM votes
GROUP BY country_name
