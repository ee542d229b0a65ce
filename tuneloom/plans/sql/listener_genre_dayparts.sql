SELECT *, plays / sum(plays) OVER (PARTITION BY user_name, time_bucket) AS bucket_share,
       row_number() OVER (PARTITION BY user_name, time_bucket ORDER BY plays DESC, genre_name)::INT AS genre_rank
FROM (
    SELECT user_name, time_bucket, genre_name, count(*) AS plays, count(*) FILTER (skipped) AS skips
    FROM {{bucketed_plays}}
    LEFT JOIN {{song_genres}} USING (song_id)
    GROUP BY ALL
)
