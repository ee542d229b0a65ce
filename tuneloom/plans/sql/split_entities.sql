SELECT song_id, song, artist, album, count(*) OVER (PARTITION BY song_id) AS plays
FROM {{exported_plays}}
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY played_at, song, artist, album) = 1
