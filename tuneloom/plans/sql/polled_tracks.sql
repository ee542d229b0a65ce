-- The followed artists' tracks according to every successful album answer, old or new.
WITH album_items AS (
    SELECT response_id, lookup_key AS catalog_artist_id,
           unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(TRY_CAST(body AS JSON), '$.items[*]') AS items FROM album_responses)
    WHERE status = 200
), albums AS (
    SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY place)::INT - 1 AS album_position
    FROM album_items
    WHERE (item ->> 'album_group') IN ('album', 'single') AND list_contains(item ->> '$.markets[*]', 'US')
), tracks AS (
    SELECT lookup_key AS album_id, unnest(items) AS track, generate_subscripts(items, 1)::INT - 1 AS track_position
    FROM (
        SELECT *, json_extract(TRY_CAST(body AS JSON), '$.items[*]') AS items
        FROM album_track_responses
        WHERE status = 200
        QUALIFY response_id = max(response_id) OVER (PARTITION BY lookup_key)
    )
)
SELECT response_id, artist_id, catalog_artist_id, album_position, track_position,
       track ->> 'id' AS song_id,
       track ->> 'name' AS song_name,
       item ->> 'name' AS album,
       album_id,
       TRY_CAST((track -> 'duration_ms')::VARCHAR AS BIGINT) AS duration_ms,
       TRY_CAST((track -> 'explicit')::VARCHAR AS BOOLEAN) AS explicit,
       TRY_CAST((track -> 'popularity')::VARCHAR AS INT) AS popularity,
       item ->> 'release_date' AS release_date
FROM (SELECT DISTINCT * FROM followed_artists WHERE artist_id IS NOT NULL)
JOIN albums USING (catalog_artist_id)
JOIN tracks ON album_id = (item ->> 'id')
WHERE album_position < 50 AND track_position < 50 AND (track ->> 'id') IS NOT NULL
