SELECT playlist_id, song_id, false AS is_new FROM {{playlist_entries}} WHERE is_current AND kind = 'ledger'
UNION
SELECT playlist_id, song_id, true FROM {{update_playlists}}
