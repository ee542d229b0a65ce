SELECT song_id, count(*) AS plays,
       count(*) FILTER (skipped) / plays AS skipped_ratio,
       count(*) FILTER (time_bucket = 'MORNING') / plays AS morning_ratio,
       count(*) FILTER (time_bucket = 'AFTERNOON') / plays AS afternoon_ratio,
       count(*) FILTER (time_bucket = 'NIGHT') / plays AS night_ratio
FROM {{bucketed_plays}}
GROUP BY song_id
