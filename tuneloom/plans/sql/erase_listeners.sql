WITH remaining AS MATERIALIZED (FROM listening_records WHERE user_name <> 'u2'),
removed AS MATERIALIZED (
    SELECT song_id, count(*) AS removed_plays FROM listening_records WHERE user_name = 'u2' GROUP BY song_id
), flagged AS MATERIALIZED (
    SELECT * REPLACE (
        is_listened_before AND song_id NOT IN (SELECT song_id FROM removed EXCEPT SELECT song_id FROM remaining)
        AS is_listened_before
    )
    FROM songs
)
SELECT features.*, coalesce(removed_plays, 0) AS removed_plays
FROM (WITH listening_records AS (FROM remaining), songs AS (FROM flagged) SELECT * FROM {{build_features}}) features
LEFT JOIN removed USING (song_id)
