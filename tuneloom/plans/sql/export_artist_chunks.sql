SELECT artist_id, artist_name, place // 15 AS chunk_id, (place % 15)::INT AS row_in_chunk
FROM (SELECT *, row_number() OVER (ORDER BY artist_id) - 1 AS place FROM artists)
