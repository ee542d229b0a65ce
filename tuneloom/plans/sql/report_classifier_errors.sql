WITH tags AS (
    SELECT main_genre, count(*) AS artist_count, any_value(predicted_genre) AS label,
           nullif(regexp_extract(main_genre, '[^\x00-\x7F]'), '') AS beyond_ascii
    FROM {{classify_artist_genres}}
    WHERE main_genre IS NOT NULL
    GROUP BY main_genre
)
SELECT main_genre, artist_count,
       CASE WHEN beyond_ascii IS NOT NULL THEN 'failed'
            WHEN label IS NULL THEN 'no_label'
            ELSE 'labelled' END AS outcome,
       CASE WHEN beyond_ascii IS NULL THEN label END AS predicted_genre,
       'cannot encode ' || beyond_ascii AS error_message
FROM tags
