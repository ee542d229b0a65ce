SELECT DISTINCT artist_name AS artist, coalesce(t.genres, '') AS genres
FROM artists
LEFT JOIN {{tag_lists}} t ON t.artist = artist_name
WHERE artist_name IS NOT NULL
