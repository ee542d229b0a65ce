SELECT song_id, artist_id, genre_name, u1 AS u1_score, u2 AS u2_score, u3 AS u3_score,
       3 - list_count([s.u1_score, s.u2_score, s.u3_score])::INT AS filled_scores,
       morning_score, afternoon_score, night_score
FROM {{familiar_scores}} s
WHERE genre <> '*'
