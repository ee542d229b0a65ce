-- Every playlist file with its ids if it is a readable list, and whether it is the current one.
SELECT file_id, playlist_id, kind,
       file_id = max(file_id) OVER (PARTITION BY playlist_id, kind) AS is_current,
       nullif(regexp_replace(file_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS stripped,
       CASE WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(parsed, '$[*]'))
            THEN parsed ->> '$[*]' END AS ids
FROM (SELECT *, TRY_CAST(file_text AS JSON) AS parsed FROM playlist_files)
