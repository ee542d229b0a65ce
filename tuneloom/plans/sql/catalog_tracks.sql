-- The tracks whose newest successful answer is usable.
SELECT * EXCLUDE (response_id)
FROM {{usable_track_answers}}
WHERE response_id IN (SELECT max(response_id) FROM track_responses WHERE status = 200 GROUP BY lookup_key)
