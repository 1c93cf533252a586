WITH lists AS (
    SELECT code, unnest(['category', 'country']) AS tag_type,
           string_split(unnest([categories_tags, countries_tags]), ',') AS tags
    FROM ${silver}
), pieces AS (
    SELECT code, tag_type, unnest(tags) AS text, generate_subscripts(tags, 1) AS place FROM lists
)
SELECT code, tag_type, left(replace(${ascii_key}, ' ', ''), if(tag_type = 'country', 64, 255)) AS tag_key,
       min(place)::INT AS tag_position
FROM pieces
WHERE if(tag_type = 'country', regexp_full_match(tag_key, '[a-z]{2}:[a-z0-9-]+'), length(tag_key) > 3)
GROUP BY ALL
