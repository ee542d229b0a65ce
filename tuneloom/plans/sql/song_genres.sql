-- Every song with its artist's genre.
SELECT song_id, song_name, artist_id, genre_id, genre_name, popularity, release_date, is_listened_before
FROM songs
LEFT JOIN artists USING (artist_id)
LEFT JOIN genres USING (genre_id)
