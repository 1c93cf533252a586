SELECT * FROM ${cleaned_export}
WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, row_id DESC) = 1
