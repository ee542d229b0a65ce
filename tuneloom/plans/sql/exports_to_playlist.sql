WITH reclassified AS MATERIALIZED (
    SELECT artist_id, artist_name, p.genre_id
    FROM artists
    LEFT JOIN {{predicted_genres}} p ON artist = artist_name
), rebuilt AS MATERIALIZED {{rebuild_songs_with_releases}}
SELECT *
FROM (
    WITH artists AS (FROM reclassified),
    songs AS (FROM rebuilt),
    listening_records AS MATERIALIZED {{clean_history}}
    SELECT * FROM {{recommend_playlist}}
)
