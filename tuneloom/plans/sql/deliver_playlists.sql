-- A playlist offers the same songs in every run, until the stand-in accepts them.
WITH files AS MATERIALIZED (FROM {{playlist_versions}} WHERE is_current),
remotes AS (FROM files WHERE kind = 'remote_id' AND stripped IS NOT NULL),
unsent AS (
    SELECT *, false AS created FROM {{update_playlists}}
    UNION ALL BY NAME
    SELECT *, 'new-' || playlist_id AS remote_id, true AS created
    FROM {{init_playlists}} ANTI JOIN remotes USING (playlist_id)
), saved AS (
    SELECT playlist_id, false AS created, count(DISTINCT song_id) AS earlier_songs
    FROM {{playlist_entries}}
    WHERE is_current AND kind = 'ledger'
    GROUP BY playlist_id
), offers AS (
    SELECT playlist_id, remote_id, created, string_agg(track_uri, ',' ORDER BY queue_position) AS track_uris,
           count(DISTINCT song_id) AS new_songs
    FROM unsent
    GROUP BY ALL
), attempts AS (
    SELECT *, md5(run_number || ':' || remote_id) >= '4' AS delivered
    FROM offers LEFT JOIN saved USING (playlist_id, created), (VALUES (1), (2), (3)) runs(run_number)
)
SELECT run_number, playlist_id, remote_id, track_uris, created AND run_number = 1 AS created, delivered,
       coalesce(earlier_songs, 0) + if(delivered, new_songs, 0) AS ledger_size
FROM attempts
QUALIFY run_number <= min(if(delivered, run_number, 3)) OVER (PARTITION BY playlist_id)
