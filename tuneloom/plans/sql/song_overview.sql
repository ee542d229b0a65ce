-- Every song with its artist, genre, plays and features, and whether it is recommended.
SELECT song_id, song_name, artist_name, genre_name, coalesce(plays, 0) AS plays,
       skipped_ratio, u1_score, u2_score, u3_score,
       song_id IN (SELECT song_id FROM {{recommend_playlist}}) AS recommended
FROM {{build_features}}
LEFT JOIN artists USING (artist_id)
LEFT JOIN (SELECT song_id, count(*) AS plays FROM listening_records GROUP BY song_id) USING (song_id)
