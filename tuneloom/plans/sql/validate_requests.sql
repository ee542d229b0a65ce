SELECT playlist_id,
       CASE WHEN count(m.user_name) = 0 THEN 'no_listeners'
            WHEN time_of_day IN ('morning', 'afternoon', 'night') THEN 'ok'
            ELSE 'bad_time_of_day' END AS verdict,
       count(m.user_name)::INT AS member_count,
       (count(m.user_name) - count(active.user_name))::INT AS silent_members,
       genre IS NULL OR genre IN (SELECT genre_name FROM genres) AS known_genre,
       discovery IS NOT FALSE AS discovery,
       underground IS TRUE AS underground
FROM playlist_requests r
LEFT JOIN {{request_members}} m USING (playlist_id)
LEFT JOIN (SELECT DISTINCT user_name FROM listening_records) active ON active.user_name = m.user_name
GROUP BY playlist_id, time_of_day, genre, r.discovery, r.underground
