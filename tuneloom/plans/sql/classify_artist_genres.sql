SELECT artist, t.genres, main_genre, genre_name AS predicted_genre
FROM {{fetch_artist_tags}} t
LEFT JOIN (FROM {{main_tags}} WHERE separators = ',;') USING (artist)
LEFT JOIN {{predicted_genres}} USING (artist)
