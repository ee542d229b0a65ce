WITH members AS MATERIALIZED (FROM {{request_members}} SEMI JOIN {{valid_requests}} USING (playlist_id))
SELECT played.*, artist_id, coalesce(scored_members, 0)::INT AS scored_members, mean_score
FROM (
    SELECT playlist_id, song_id, count(*) AS plays,
           count(*) FILTER (skipped) / plays AS skipped_ratio,
           count(*) FILTER (time_bucket = 'MORNING') / plays AS morning_ratio,
           count(*) FILTER (time_bucket = 'AFTERNOON') / plays AS afternoon_ratio,
           count(*) FILTER (time_bucket = 'NIGHT') / plays AS night_ratio
    FROM members
    JOIN {{bucketed_plays}} USING (user_name)
    GROUP BY playlist_id, song_id
) played
JOIN songs USING (song_id)
LEFT JOIN (
    SELECT playlist_id, artist_id, count(*) AS scored_members, avg(user_pref_score) AS mean_score
    FROM members
    JOIN {{listener_artist_preferences}} USING (user_name)
    GROUP BY ALL
) USING (playlist_id, artist_id)
