SELECT genre, count(*) AS eligible_songs,
       coalesce(median(u1_score), 0) AS u1_median,
       coalesce(median(u2_score), 0) AS u2_median,
       coalesce(median(u3_score), 0) AS u3_median,
       avg(popularity) AS mean_popularity
FROM {{eligible_songs}}
GROUP BY genre
