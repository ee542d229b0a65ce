SELECT file_path, outcome, len(records) AS record_count,
       CASE WHEN outcome = 'loaded' THEN coalesce(plays, 0) END AS plays,
       CASE WHEN outcome = 'loaded' THEN coalesce(plays - timed, 0) END AS untimed_plays
FROM {{export_outcomes}}
LEFT JOIN (
    SELECT file_path, count(*) AS plays, count(played_at) AS timed FROM {{exported_plays}} GROUP BY file_path
) USING (file_path)
