SELECT * EXCLUDE (response_id)
FROM {{polled_tracks}}
WHERE response_id IN (SELECT max(response_id) FROM album_responses WHERE status = 200 GROUP BY lookup_key)
