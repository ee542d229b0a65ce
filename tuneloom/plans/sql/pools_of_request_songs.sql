-- Each request's pool, by scoring every row of a surrounding "request_songs" for every member.
WITH eligible AS MATERIALIZED (
    SELECT *, avg(popularity) OVER (PARTITION BY playlist_id) AS mean_popularity
    FROM request_songs
    WHERE skipped_ratio < 0.5 AND (genre IS NULL OR genre = genre_name)
), filled AS (
    SELECT playlist_id, song_id,
           coalesce(user_pref_score, median(user_pref_score) OVER (PARTITION BY playlist_id, user_name), 0) AS taste
    FROM eligible
    JOIN {{request_members}} USING (playlist_id)
    LEFT JOIN {{listener_artist_preferences}} USING (user_name, artist_id)
), capped AS (
    SELECT playlist_id, song_id, artist_id,
           if(time_of_day = 'morning', 0.3, 0.05) * morning_ratio
               + if(time_of_day = 'afternoon', 0.3, 0.05) * afternoon_ratio
               + if(time_of_day = 'night', 0.3, 0.05) * night_ratio
               + 0.6 * taste AS score
    FROM eligible
    JOIN (SELECT playlist_id, song_id, avg(taste) AS taste FROM filled GROUP BY ALL) USING (playlist_id, song_id)
    WHERE is_listened_before AND (NOT underground OR popularity < mean_popularity)
    QUALIFY row_number() OVER (PARTITION BY playlist_id, artist_id ORDER BY round(score, 9) DESC, song_id) <= 15
)
SELECT *, row_number() OVER (PARTITION BY playlist_id ORDER BY round(score, 9) DESC, song_id)::INT AS pool_rank
FROM capped
QUALIFY pool_rank <= 100
