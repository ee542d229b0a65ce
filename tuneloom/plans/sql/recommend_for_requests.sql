WITH pools AS MATERIALIZED {{request_pools}},
candidates AS (
    SELECT DISTINCT playlist_id, s.song_id FROM pools JOIN songs s USING (artist_id) WHERE NOT is_listened_before
)
SELECT playlist_id, song_id, song_name, artist_id, origin
FROM {{draws_from_pools}}
JOIN songs USING (song_id)
