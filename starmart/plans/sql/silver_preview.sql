SELECT code, product_name_clean, brands, countries_tags, nutriscore_grade, sugars_100g, salt_100g,
       completeness_score, quality_issues_json
FROM ${silver}
ORDER BY code
LIMIT 10
