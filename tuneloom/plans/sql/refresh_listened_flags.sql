SELECT song_id, artist_id, count(*) AS plays, count(DISTINCT user_name) AS listener_count,
       min(played_at) AS first_played_at
FROM songs
JOIN listening_records USING (song_id)
WHERE NOT is_listened_before
GROUP BY ALL
