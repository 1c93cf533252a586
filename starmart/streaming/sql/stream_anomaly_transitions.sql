SELECT edit_id, code, published_at, if(is_anomalous, 'raised', 'cleared') AS transition,
       lag(edit_id) OVER in_order AS previous_edit_id
FROM ${cleaned_edits}
WHERE is_usable
WINDOW in_order AS (PARTITION BY code ORDER BY published_at, edit_id)
QUALIFY is_anomalous <> lag(is_anomalous, 1, false) OVER in_order
