WITH wanted AS (
    SELECT 'tags' AS service, artist_name AS lookup_key FROM artists
    UNION SELECT 'tracks', song_id FROM {{exported_plays}}
    UNION SELECT 'albums', catalog_artist_id FROM followed_artists
), responses AS (
    SELECT 'tags' AS service, * FROM tag_responses
    UNION ALL SELECT 'tracks', * FROM track_responses
    UNION ALL SELECT 'albums', * FROM album_responses
)
SELECT service, lookup_key, count(response_id) AS attempts,
       CASE WHEN count(response_id) = 0 THEN 'never_asked'
            WHEN bool_or(status = 200) THEN 'bad_body'
            WHEN last(status ORDER BY response_id) = 404 THEN 'not_found'
            ELSE 'failed' END AS reason
FROM wanted
LEFT JOIN responses USING (service, lookup_key)
WHERE lookup_key IS NOT NULL
GROUP BY service, lookup_key
HAVING last(json_type(TRY_CAST(body AS JSON)) ORDER BY response_id) FILTER (status = 200)
       IS DISTINCT FROM 'OBJECT'
