WITH request_songs AS (
    FROM {{valid_requests}}
    JOIN (
        SELECT * EXCLUDE (song_name), unnest(['any', 'only ' || genre_name]) AS choice
        FROM {{song_genres}}
        JOIN {{song_play_ratios}} USING (song_id)
    ) ON choice = coalesce('only ' || genre, 'any')
)
SELECT * FROM {{pools_of_request_songs}}
