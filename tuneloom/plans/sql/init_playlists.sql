SELECT playlist_id, list_position AS queue_position, song_id, 'spotify:track:' || song_id AS track_uri
FROM {{playlist_entries}}
WHERE is_current AND kind = 'queue'
