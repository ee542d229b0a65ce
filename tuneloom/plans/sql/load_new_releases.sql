SELECT *, false AS inserted FROM songs
UNION ALL
SELECT song_id, song_name, artist_id, album, album_id, duration_ms, explicit, popularity, release_date,
       false, true
FROM {{expand_releases}}
WHERE release_date >= '2025-05-25' AND release_date < '2025-06-01'
  AND song_id NOT IN (SELECT song_id FROM songs)
QUALIFY row_number() OVER (
    PARTITION BY song_id ORDER BY artist_id, catalog_artist_id, album_position, track_position
) = 1
