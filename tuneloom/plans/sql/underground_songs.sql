SELECT song_id, genre_name, popularity, skipped_ratio,
       avg(popularity) OVER (PARTITION BY genre_name) AS mean_popularity
FROM {{eligible_songs}}
WHERE genre <> '*'
QUALIFY popularity < mean_popularity
