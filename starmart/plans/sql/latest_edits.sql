SELECT * FROM ${cleaned_edits}
WHERE is_usable
QUALIFY row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, edit_id DESC) = 1
