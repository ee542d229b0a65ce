SELECT song_id AS lookup_key, status, CASE WHEN status IS NOT NULL THEN body END AS body, status IS NULL AS failed
FROM (SELECT DISTINCT song_id FROM {{exported_plays}})
LEFT JOIN (
    FROM track_responses QUALIFY response_id = max(response_id) OVER (PARTITION BY lookup_key)
) newest ON newest.lookup_key = song_id
