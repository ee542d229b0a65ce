-- The exports' artists that the stored table lacks, without their ids.
SELECT artist_name, genre_id
FROM {{exported_artists}} e
ANTI JOIN artists a ON upper(trim(a.artist_name, ' ')) = upper(trim(e.artist_name, ' '))
