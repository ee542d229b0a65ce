SELECT f.*,
       (SELECT count(*) FROM listening_records r
        WHERE r.song_id = f.song_id AND loaded_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00') AS new_plays
FROM {{build_features}} f
