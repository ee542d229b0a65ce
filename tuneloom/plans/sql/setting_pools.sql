-- The default group's pool under every genre, time of day and underground mode.
WITH scored AS (
    SELECT genre, underground, song_id, artist_id,
           unnest(['morning', 'afternoon', 'night']) AS time_of_day,
           unnest([morning_score, afternoon_score, night_score]) AS score
    FROM (SELECT *, unnest([false, true]) AS underground FROM {{familiar_scores}})
    WHERE NOT underground OR popularity < mean_popularity
), capped AS (
    FROM scored
    QUALIFY row_number() OVER (
        PARTITION BY genre, time_of_day, underground, artist_id ORDER BY round(score, 9) DESC, song_id
    ) <= 15
)
SELECT *,
       row_number() OVER (
           PARTITION BY genre, time_of_day, underground ORDER BY round(score, 9) DESC, song_id
       )::INT AS pool_rank
FROM capped
QUALIFY pool_rank <= 100
