WITH files AS MATERIALIZED (FROM {{playlist_versions}} WHERE is_current)
SELECT playlist_id, stripped AS remote_id, queue_position, song_id, track_uri
FROM {{init_playlists}}
JOIN (FROM files WHERE kind = 'remote_id' AND stripped IS NOT NULL) USING (playlist_id)
ANTI JOIN (FROM files WHERE kind = 'ledger' AND ids IS NULL) USING (playlist_id)
ANTI JOIN (FROM {{playlist_entries}} WHERE is_current AND kind = 'ledger') USING (playlist_id, song_id)
