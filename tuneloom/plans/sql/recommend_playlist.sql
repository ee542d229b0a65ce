SELECT *
FROM {{build_features}}
WHERE song_id IN (
    SELECT song_id
    FROM {{recommend_all_settings}}
    WHERE genre = 'alternative' AND time_of_day = 'night' AND discovery AND NOT underground
)
