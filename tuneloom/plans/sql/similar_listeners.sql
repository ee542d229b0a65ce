WITH profiles AS MATERIALIZED (FROM {{listener_profiles}} WHERE size >= 10)
SELECT a.user_name AS user_a, b.user_name AS user_b, count(*) AS shared_artists,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM profiles a
JOIN profiles b ON a.artist_id = b.artist_id AND a.user_name < b.user_name
GROUP BY a.user_name, b.user_name, a.size, b.size
HAVING jaccard >= 0.4
