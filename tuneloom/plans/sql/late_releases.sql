WITH polls AS MATERIALIZED (
    SELECT *, TRY_CAST(body AS JSON) AS answer
    FROM album_responses
    WHERE status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), listings AS (
    SELECT lookup_key, response_id, fetched_at, item ->> 'id' AS album_id, item ->> 'release_date' AS release_date
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM (SELECT *, json_extract(answer, '$.items[*]') AS items FROM polls)
    )
    WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lookup_key, album_id ORDER BY response_id, place) = 1
)
SELECT l.lookup_key AS catalog_artist_id, album_id, release_date, week_start,
       l.fetched_at AS first_seen_at, count(*) AS missed_polls
FROM listings l
JOIN {{release_weeks}} ON release_date >= first_day AND release_date < next_first_day
JOIN polls p ON p.lookup_key = l.lookup_key AND p.response_id < l.response_id
WHERE timezone('UTC', p.fetched_at) >= week_start + 7
GROUP BY ALL
