-- Every listener's plays by known artist, with the size and the length of that profile.
SELECT user_name, artist_id, listen_count,
       count(*) OVER (PARTITION BY user_name) AS size,
       sqrt(sum(listen_count * listen_count) OVER (PARTITION BY user_name)) AS length
FROM {{listener_artist_preferences}}
WHERE artist_id IS NOT NULL
