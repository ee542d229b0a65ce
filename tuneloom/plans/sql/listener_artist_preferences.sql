WITH counts AS (
    SELECT user_name, artist_id, count(*) AS listen_count, total_listens
    FROM (SELECT *, count(*) OVER (PARTITION BY user_name) AS total_listens FROM listening_records)
    JOIN songs USING (song_id)
    GROUP BY ALL
)
SELECT user_name, artist_id, listen_count, total_listens, listen_count / total_listens AS raw_pref,
       if(most = fewest, 1, (listen_count - fewest) / (most - fewest)) AS user_pref_score
FROM counts
JOIN (
    SELECT user_name, min(listen_count) AS fewest, max(listen_count) AS most FROM counts GROUP BY ALL
) USING (user_name)
