WITH offers AS (
    SELECT brand_member_key AS brand, country_code AS country, category_code AS category, date_value::VARCHAR AS time
    FROM ${silver}
)
SELECT dimension, natural_key, member_id AS stored_id, member_id FROM ${stored_members}
UNION ALL
SELECT dimension, natural_key, NULL, member_id FROM ${new_members}
