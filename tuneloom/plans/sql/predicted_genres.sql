-- The genre that the keywords give each tagged name, by trying every position of its main tag.
SELECT artist, genre_id, genre_name
FROM (
    SELECT artist, main_genre, unnest(range(1, length(main_genre) + 1)) AS place
    FROM {{main_tags}}
    WHERE separators = ',;'
)
JOIN (SELECT genre_id, genre_name, unnest(keywords) AS keyword FROM genres)
  ON keyword <> '' AND substr(main_genre, place, length(keyword)) = keyword
WHERE NOT regexp_matches(left(main_genre, place - 1), '[a-z0-9]$')
  AND NOT regexp_matches(substr(main_genre, place + length(keyword)), '^[a-z0-9]')
QUALIFY row_number() OVER (PARTITION BY artist ORDER BY place, length(keyword) DESC, genre_id) = 1
