SELECT song_id, artist_id, score, pool_rank
FROM {{setting_pools}}
WHERE genre = 'alternative' AND time_of_day = 'night' AND NOT underground
