-- The tags of every name whose newest successful answer names all of them.
SELECT lookup_key AS artist, array_to_string(names, ';') AS genres
FROM (
    SELECT lookup_key,
           list_transform(
               json_extract(TRY_CAST(body AS JSON), '$.toptags.tag[*]'), lambda tag: tag ->> 'name'
           ) AS names
    FROM tag_responses
    WHERE status = 200
    QUALIFY response_id = max(response_id) OVER (PARTITION BY lookup_key)
)
WHERE list_count(names) = len(names)
