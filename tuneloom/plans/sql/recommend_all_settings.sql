SELECT genre, time_of_day, discovery, underground, song_id, 'familiar' AS origin, score
FROM (SELECT *, unnest([false, true]) AS discovery FROM {{setting_pools}})
QUALIFY row_number() OVER (
    PARTITION BY genre, time_of_day, discovery, underground ORDER BY md5('42:pool:' || song_id)
) <= if(discovery, 20, 30)
UNION ALL
SELECT genre, time_of_day, true, underground, song_id, 'discovery', NULL
FROM {{setting_candidates}}
QUALIFY row_number() OVER (
    PARTITION BY genre, time_of_day, underground ORDER BY md5('42:discovery:' || song_id)
) <= 10
