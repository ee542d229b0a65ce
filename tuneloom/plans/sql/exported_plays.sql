-- The clean plays with the file that each came from.
SELECT CASE WHEN regexp_matches(ts, 'T.*(Z|[+-]\d\d:?\d\d)$') THEN TRY_CAST(ts AS TIMESTAMPTZ)
            WHEN regexp_matches(ts, '^\d{4}-') THEN timezone('UTC', TRY_CAST(ts AS TIMESTAMP)) END AS played_at,
       replace(spotify_track_uri, 'spotify:track:', '') AS song_id,
       master_metadata_track_name AS song,
       master_metadata_album_artist_name AS artist,
       master_metadata_album_album_name AS album,
       skipped, user_name, file_path
FROM {{scan_history}}
WHERE spotify_track_uri IS NOT NULL
