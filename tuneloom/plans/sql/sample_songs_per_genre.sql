SELECT song_id, genre_name,
       row_number() OVER (PARTITION BY genre_name ORDER BY md5('42:pool:' || song_id))::INT AS draw_rank
FROM {{song_genres}}
QUALIFY draw_rank <= 30
