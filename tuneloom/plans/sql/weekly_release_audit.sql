SELECT week_start, count(song_id) AS rows_tried, count(DISTINCT artist_id) AS artist_count,
       count(DISTINCT album_id) AS album_count, count(DISTINCT song_id) AS song_count,
       coalesce(any_value(inserted), 0) AS rows_inserted, count(song_id) = 0 AS is_empty
FROM {{release_weeks}}
LEFT JOIN {{expand_releases}} ON release_date >= first_day AND release_date < next_first_day
LEFT JOIN (
    SELECT week_start, count(*) AS inserted FROM {{backfill_weekly_releases}} GROUP BY ALL
) USING (week_start)
GROUP BY week_start
