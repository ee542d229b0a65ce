WITH profiles AS MATERIALIZED {{listener_profiles}},
members AS (
    FROM {{request_members}}
    LEFT JOIN (SELECT DISTINCT user_name, size, length FROM profiles) USING (user_name)
)
SELECT a.playlist_id, a.user_name AS user_a, b.user_name AS user_b,
       coalesce(a.size, 0) AS artists_a, coalesce(b.size, 0) AS artists_b,
       count(pb.artist_id) AS shared_artists,
       coalesce(sum(pa.listen_count * pb.listen_count), 0) / any_value(a.length * b.length) AS cosine
FROM members a
JOIN members b ON a.playlist_id = b.playlist_id AND a.user_name < b.user_name
LEFT JOIN profiles pa ON pa.user_name = a.user_name
LEFT JOIN profiles pb ON pb.user_name = b.user_name AND pb.artist_id = pa.artist_id
GROUP BY ALL
