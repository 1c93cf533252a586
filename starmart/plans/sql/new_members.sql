-- The keys in "offers", which has a column per dimension, that are not stored, numbered on from the stored ids.
WITH stored_keys AS ${stored_members}, unseen AS (
    SELECT dimension, natural_key FROM (UNPIVOT offers ON COLUMNS(*) INTO NAME dimension VALUE natural_key)
    EXCEPT
    SELECT dimension, natural_key FROM stored_keys
)
SELECT dimension, natural_key,
       (SELECT greatest(max(member_id), 0) FROM stored_keys WHERE dimension = unseen.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY natural_key) AS member_id
FROM unseen
