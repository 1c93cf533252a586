SELECT code, has_name, has_brand, has_category, has_country, has_nutrients,
       salt_sodium_ratio, completeness_score, quality_issues_json
FROM ${silver}
