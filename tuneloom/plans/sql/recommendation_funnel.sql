WITH features AS MATERIALIZED {{build_features}},
pools AS MATERIALIZED (FROM {{setting_pools}} WHERE time_of_day = 'night' AND NOT underground),
familiar_songs AS (
    SELECT genre_name, row_number() OVER (PARTITION BY genre_name, artist_id) AS place
    FROM features
    WHERE skipped_ratio < 0.5 AND is_listened_before
)
SELECT *, least(20, pooled) + least(10, candidates) AS playlist_size
FROM (
    SELECT name AS genre_name,
           (SELECT count(*) FROM features WHERE genre_name = name) AS song_count,
           (SELECT count(skipped_ratio) FROM features WHERE genre_name = name) AS played,
           (SELECT count(*) FROM features WHERE genre_name = name AND skipped_ratio < 0.5) AS eligible,
           (SELECT count(*) FROM familiar_songs WHERE genre_name = name) AS familiar,
           (SELECT count(*) FROM familiar_songs WHERE genre_name = name AND place <= 15) AS capped,
           (SELECT count(*) FROM pools WHERE genre = name) AS pooled,
           (SELECT count(DISTINCT artist_id) FROM pools WHERE genre = name) AS pool_artists,
           (SELECT count(DISTINCT s.song_id) FROM pools JOIN songs s USING (artist_id)
            WHERE genre = name AND NOT is_listened_before) AS candidates
    FROM (SELECT DISTINCT genre_name AS name FROM genres)
)
