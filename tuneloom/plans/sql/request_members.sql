-- Every request's distinct members.
SELECT DISTINCT *
FROM (SELECT playlist_id, unnest(listeners) AS user_name FROM playlist_requests)
WHERE user_name IS NOT NULL
