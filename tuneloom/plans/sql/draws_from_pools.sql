-- Each request's playlist from a surrounding "pools" and the "candidates" by their artists.
SELECT playlist_id, song_id, 'familiar' AS origin, score
FROM pools
JOIN {{valid_requests}} USING (playlist_id)
QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY md5('42:pool:' || song_id)) <= if(discovery, 20, 30)
UNION ALL
SELECT playlist_id, song_id, 'discovery', NULL
FROM (
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY md5('42:limit:' || song_id)) <= 1000
)
JOIN {{valid_requests}} USING (playlist_id)
WHERE discovery
QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY md5('42:discovery:' || song_id)) <= 10
