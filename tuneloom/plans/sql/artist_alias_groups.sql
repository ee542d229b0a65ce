WITH RECURSIVE credits AS MATERIALIZED (
    SELECT song_id, artist, count(*) AS plays FROM {{exported_plays}} WHERE trim(artist, ' ') <> '' GROUP BY ALL
), names AS (
    SELECT artist, sum(plays)::BIGINT AS plays FROM credits GROUP BY artist
), links AS MATERIALIZED (
    SELECT * FROM (
        SELECT a.artist AS one, b.artist AS other FROM credits a JOIN credits b USING (song_id)
        UNION
        SELECT a.artist, b.artist
        FROM names a JOIN names b ON upper(trim(a.artist, ' ')) = upper(trim(b.artist, ' '))
    )
), reachable AS (
    SELECT artist, artist AS relative FROM names
    UNION
    SELECT artist, other FROM reachable JOIN links ON one = relative
)
SELECT own.artist, own.plays, first(kin.artist ORDER BY kin.plays DESC, kin.artist) AS group_name,
       count(*) AS group_size
FROM reachable r
JOIN names own ON own.artist = r.artist
JOIN names kin ON kin.artist = relative
GROUP BY ALL
