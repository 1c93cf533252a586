-- Without member_id, which depends on the batch that first offers a key.
WITH offers AS (
    SELECT brand_key AS brand, country_code AS country, category_code AS category, date_value::VARCHAR AS time
    FROM ${cleaned_edits} WHERE is_usable
)
SELECT dimension, natural_key FROM ${new_members}
