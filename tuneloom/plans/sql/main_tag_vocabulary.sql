SELECT separators, main_genre, count(*) AS artist_count
FROM {{main_tags}}
WHERE main_genre IS NOT NULL AND artist IN (SELECT artist_name FROM artists)
GROUP BY ALL
