WITH songs AS MATERIALIZED {{build_songs}}
SELECT *, NULL::DATE AS week_start FROM songs
UNION ALL
SELECT * FROM {{backfill_weekly_releases}}
