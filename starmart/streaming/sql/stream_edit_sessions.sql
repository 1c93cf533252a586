WITH marked AS (
    SELECT code, published_at, edit_id,
           coalesce(published_at > lag(published_at) OVER in_order + INTERVAL 30 MINUTES, true) AS opens
    FROM ${cleaned_edits}
    WHERE code IS NOT NULL
    WINDOW in_order AS (PARTITION BY code ORDER BY published_at, edit_id)
)
SELECT code, min(published_at) AS session_start, max(published_at) AS session_end, count(*) AS edits
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY code ORDER BY published_at, edit_id) AS burst FROM marked)
GROUP BY code, burst
