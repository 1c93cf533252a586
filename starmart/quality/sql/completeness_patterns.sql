SELECT has_name, has_brand, has_category, has_country, has_nutrients,
       count(*) AS products, completeness_score, count(*) / sum(count(*)) OVER () AS share
FROM ${silver}
GROUP BY has_name, has_brand, has_category, has_country, has_nutrients, completeness_score
