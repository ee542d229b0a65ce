WITH past AS (FROM listening_records WHERE (played_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00') IS NOT TRUE),
enjoyed AS (
    SELECT DISTINCT playlist_id, song_id, true AS hit
    FROM listening_records
    JOIN {{request_members}} USING (user_name)
    WHERE played_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AND skipped IS NOT TRUE
)
SELECT playlist_id, count(*) AS pool_songs, count(hit) AS hits, count(hit) / count(*) AS hit_rate,
       min(pool_rank) FILTER (hit) AS first_hit_rank
FROM (WITH listening_records AS (FROM past) SELECT * FROM {{request_pools}})
LEFT JOIN enjoyed USING (playlist_id, song_id)
GROUP BY playlist_id
