WITH files AS MATERIALIZED (FROM {{playlist_versions}} WHERE is_current),
queued AS (
    SELECT playlist_id, song_id,
           row_number() OVER (PARTITION BY playlist_id ORDER BY song_id)::INT - 1 AS queue_position,
           'spotify:track:' || song_id AS track_uri,
           if(stripped IS NULL, 'init', 'update') AS sync_mode
    FROM {{recommend_for_requests}}
    LEFT JOIN (FROM files WHERE kind = 'remote_id') USING (playlist_id)
)
SELECT * FROM queued WHERE sync_mode = 'init'
UNION ALL
SELECT *
FROM queued
ANTI JOIN (FROM files WHERE kind = 'ledger' AND ids IS NULL) USING (playlist_id)
ANTI JOIN (FROM {{playlist_entries}} WHERE is_current AND kind = 'ledger') USING (playlist_id, song_id)
WHERE sync_mode = 'update'
