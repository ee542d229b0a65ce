SELECT playlist_id, kind, list_position, song_id,
       row_number() OVER (PARTITION BY file_id, song_id ORDER BY list_position) > 1 AS is_repeat,
       song_id IN (SELECT song_id FROM songs) AS is_known
FROM {{playlist_entries}}
WHERE is_current
