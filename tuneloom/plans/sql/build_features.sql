WITH tastes AS MATERIALIZED {{listener_artist_preferences}}
SELECT s.*, skipped_ratio, morning_ratio, afternoon_ratio, night_ratio,
       (SELECT user_pref_score FROM tastes t WHERE t.artist_id = s.artist_id AND user_name = 'u1') AS u1_score,
       (SELECT user_pref_score FROM tastes t WHERE t.artist_id = s.artist_id AND user_name = 'u2') AS u2_score,
       (SELECT user_pref_score FROM tastes t WHERE t.artist_id = s.artist_id AND user_name = 'u3') AS u3_score
FROM {{song_genres}} s
LEFT JOIN {{song_play_ratios}} USING (song_id)
