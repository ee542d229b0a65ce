WITH early_plays AS MATERIALIZED (FROM listening_records WHERE loaded_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'),
with_releases AS MATERIALIZED {{load_new_releases}}
SELECT 1 AS load_number, * FROM (WITH listening_records AS (FROM early_plays) SELECT * FROM {{song_overview}})
UNION ALL
SELECT 2, * FROM (WITH songs AS (FROM with_releases) SELECT * FROM {{song_overview}})
