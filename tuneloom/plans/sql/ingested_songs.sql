-- The song table of an ingest into an empty warehouse, with names in place of artist ids.
WITH exported AS MATERIALIZED {{exported_artists}}
SELECT song_id, track_name AS song_name, t.album, album_id, duration_ms, explicit, popularity, release_date,
       true AS is_listened_before,
       coalesce(as_heard.artist_name, as_listed.artist_name) AS artist_name,
       if(as_heard.artist_name IS NULL, as_listed.genre_name, as_heard.genre_name) AS genre_name,
       plays
FROM {{catalog_tracks}} t
JOIN {{split_entities}} h ON song_id = track_id
LEFT JOIN exported as_heard ON upper(trim(as_heard.artist_name, ' ')) = upper(trim(h.artist, ' '))
LEFT JOIN exported as_listed ON upper(trim(as_listed.artist_name, ' ')) = upper(trim(t.artist, ' '))
