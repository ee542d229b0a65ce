-- The artist table that the exports give, without its ids.
SELECT artist_name, genre_id, genre_name, spellings, heard_songs
FROM (
    SELECT min(artist) AS artist_name, count(DISTINCT artist) AS spellings, count(*) AS heard_songs
    FROM {{split_entities}}
    WHERE artist IS NOT NULL
    GROUP BY upper(trim(artist, ' '))
)
LEFT JOIN {{predicted_genres}} ON artist = artist_name
