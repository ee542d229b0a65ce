-- Every successful track answer that has all five main fields.
SELECT *
FROM (
    SELECT lookup_key AS track_id,
           answer ->> 'name' AS track_name,
           answer ->> '$.artists[0].name' AS artist,
           answer ->> '$.album.name' AS album,
           answer ->> '$.album.id' AS album_id,
           TRY_CAST(regexp_extract((answer -> 'duration_ms')::VARCHAR, '^-?\d+$') AS BIGINT) AS duration_ms,
           TRY_CAST((answer -> 'explicit')::VARCHAR AS BOOLEAN) AS explicit,
           TRY_CAST(regexp_extract((answer -> 'popularity')::VARCHAR, '^-?\d+$') AS INT) AS popularity,
           answer ->> '$.album.release_date' AS release_date,
           response_id
    FROM (SELECT *, TRY_CAST(body AS JSON) AS answer FROM track_responses WHERE status = 200)
)
WHERE track_name IS NOT NULL AND artist IS NOT NULL AND album IS NOT NULL
  AND duration_ms IS NOT NULL AND popularity IS NOT NULL
