SELECT played_at, song_id, user_name, bool_or(skipped) AS skipped
FROM {{exported_plays}} e
WHERE NOT EXISTS (
    FROM listening_records r
    WHERE r.user_name = e.user_name AND r.song_id = e.song_id AND r.played_at IS NOT DISTINCT FROM e.played_at
)
GROUP BY ALL
