SELECT genre, song_id, artist_id, best_pool_rank
FROM {{setting_candidates}}
WHERE time_of_day = 'night' AND NOT underground
