SELECT user_name, count(*) AS plays,
       count(*) - count(s.song_id) AS unknown_song_plays,
       count(s.song_id) - count(a.artist_id) AS no_artist_plays,
       count(a.artist_id) - count(g.genre_id) AS no_genre_plays,
       count(g.genre_id) AS covered_plays,
       count(g.genre_id) / count(*) AS coverage
FROM listening_records r
LEFT JOIN songs s ON s.song_id = r.song_id
LEFT JOIN artists a ON a.artist_id = s.artist_id
LEFT JOIN genres g ON g.genre_id = a.genre_id
GROUP BY user_name
