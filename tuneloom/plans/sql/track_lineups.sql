-- The stored artists that each track's newest successful answer credits.
SELECT lookup_key AS track_id, list(DISTINCT artist_id) AS artist_ids
FROM (
    SELECT lookup_key, unnest(TRY_CAST(body AS JSON) ->> '$.artists[*].name') AS credited
    FROM track_responses
    WHERE response_id IN (SELECT max(response_id) FROM track_responses WHERE status = 200 GROUP BY lookup_key)
)
JOIN (
    SELECT upper(trim(artist_name, ' ')) AS name, min(artist_id) AS artist_id FROM artists GROUP BY ALL
) ON name = upper(trim(credited, ' '))
GROUP BY lookup_key
