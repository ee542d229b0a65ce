SELECT file_path,
       nullif(regexp_extract(split_part(file_path, '/', 1), '([^\s\pZ]+)[\s\pZ]*$', 1), '') AS user_name,
       record ->> 'ts' AS ts,
       record ->> 'master_metadata_track_name' AS master_metadata_track_name,
       record ->> 'master_metadata_album_artist_name' AS master_metadata_album_artist_name,
       record ->> 'master_metadata_album_album_name' AS master_metadata_album_album_name,
       record ->> 'spotify_track_uri' AS spotify_track_uri,
       CASE WHEN json_type(record, 'skipped') = 'BOOLEAN' THEN (record ->> 'skipped') = 'true' END AS skipped
FROM (SELECT file_path, unnest(records) AS record FROM {{export_outcomes}})
