SELECT user_name, genre_name, count(*) AS scored_songs, median(user_pref_score) AS median_score
FROM {{eligible_songs}}
JOIN {{listener_artist_preferences}} USING (artist_id)
WHERE genre <> '*'
GROUP BY ALL
