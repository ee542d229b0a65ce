-- The requests that can be served, with their flags filled in.
SELECT playlist_id, time_of_day, genre, v.discovery, v.underground
FROM {{validate_requests}} v
JOIN playlist_requests USING (playlist_id)
WHERE verdict = 'ok'
