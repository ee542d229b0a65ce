WITH merged AS MATERIALIZED (
    SELECT song_id,
           coalesce(b.song_name, s.song_name) AS song_name,
           coalesce(s.artist_id, b.artist_id) AS artist_id,
           coalesce(b.album, s.album) AS album,
           coalesce(b.album_id, s.album_id) AS album_id,
           coalesce(b.duration_ms, s.duration_ms) AS duration_ms,
           coalesce(b.explicit, s.explicit) AS explicit,
           coalesce(b.popularity, s.popularity) AS popularity,
           coalesce(b.release_date, s.release_date) AS release_date,
           b.is_listened_before IS TRUE OR s.is_listened_before IS TRUE AS is_listened_before
    FROM songs s
    FULL JOIN {{build_songs}} b USING (song_id)
)
SELECT *,
       CASE WHEN song_id NOT IN (SELECT song_id FROM songs) THEN 'inserted'
            WHEN song_id IN (SELECT song_id FROM (FROM merged INTERSECT FROM songs)) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged
