-- The exact numbers that the reach estimate aims at.
SELECT artist_id, coalesce(time_bucket, 'ALL') AS time_bucket, count(*) AS plays,
       count(DISTINCT user_name) AS listeners
FROM {{bucketed_plays}}
JOIN songs USING (song_id)
WHERE artist_id IS NOT NULL
GROUP BY GROUPING SETS ((artist_id, time_bucket), (artist_id))
