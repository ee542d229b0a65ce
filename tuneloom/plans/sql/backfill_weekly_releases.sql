SELECT song_id, song_name, artist_id, album, album_id, duration_ms, explicit, popularity, release_date,
       false AS is_listened_before, week_start
FROM {{expand_releases}}
JOIN {{release_weeks}} ON release_date >= first_day AND release_date < next_first_day
WHERE song_id NOT IN (SELECT song_id FROM songs)
QUALIFY row_number() OVER (
    PARTITION BY song_id ORDER BY week_start, artist_id, catalog_artist_id, album_position, track_position
) = 1
