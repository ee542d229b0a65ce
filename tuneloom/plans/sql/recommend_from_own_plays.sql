WITH request_songs AS MATERIALIZED (
    SELECT *, true AS is_listened_before
    FROM {{request_features}}
    JOIN {{valid_requests}} USING (playlist_id)
    JOIN (SELECT song_id, genre_name, popularity FROM {{song_genres}}) USING (song_id)
), pools AS MATERIALIZED {{pools_of_request_songs}},
candidates AS (
    SELECT playlist_id, s.song_id FROM pools JOIN songs s USING (artist_id)
    EXCEPT
    SELECT playlist_id, song_id FROM request_songs
)
SELECT * FROM {{draws_from_pools}}
