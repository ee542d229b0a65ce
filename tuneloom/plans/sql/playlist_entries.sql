-- The non-null entries of every readable queue and ledger version.
SELECT *
FROM (
    SELECT file_id, playlist_id, kind, is_current,
           generate_subscripts(ids, 1)::INT - 1 AS list_position, unnest(ids) AS song_id
    FROM {{playlist_versions}}
    WHERE kind IN ('queue', 'ledger')
)
WHERE song_id IS NOT NULL
