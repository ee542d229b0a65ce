-- The unheard songs that each of the default group's pools draws its discoveries from.
SELECT genre, time_of_day, underground, song_id, artist_id, best_pool_rank
FROM (
    SELECT genre, time_of_day, underground, artist_id, min(pool_rank) AS best_pool_rank
    FROM {{setting_pools}}
    GROUP BY ALL
)
JOIN songs USING (artist_id)
WHERE NOT is_listened_before
QUALIFY row_number() OVER (
    PARTITION BY genre, time_of_day, underground ORDER BY md5('42:limit:' || song_id)
) <= 1000
