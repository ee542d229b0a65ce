WITH ids AS (SELECT upper(trim(artist_name, ' ')) AS name, min(artist_id) AS artist_id FROM artists GROUP BY ALL)
SELECT track_id AS song_id, track_name AS song_name,
       coalesce(as_heard.artist_id, as_listed.artist_id) AS artist_id,
       t.album, album_id, duration_ms, explicit, popularity, release_date,
       h.song_id IS NOT NULL AS is_listened_before
FROM {{catalog_tracks}} t
LEFT JOIN {{split_entities}} h ON h.song_id = track_id
LEFT JOIN ids as_heard ON as_heard.name = upper(trim(h.artist, ' '))
LEFT JOIN ids as_listed ON as_listed.name = upper(trim(t.artist, ' '))
