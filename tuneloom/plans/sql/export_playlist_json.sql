SELECT coalesce(
           E'[\n' || string_agg('    ' || to_json(song_id), E',\n' ORDER BY song_id) || E'\n]', '[]'
       ) AS song_ids_json,
       count(*) AS song_count
FROM {{recommend_playlist}}
