SELECT * REPLACE (
    nullif(song_id, '') AS song_id, nullif(song_name, '') AS song_name, nullif(album, '') AS album,
    nullif(album_id, '') AS album_id, nullif(release_date, '') AS release_date
)
FROM songs
