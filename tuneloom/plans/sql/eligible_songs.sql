-- The seldom-skipped songs, once under their genre and once under "*".
SELECT *
FROM (SELECT *, unnest([genre_name, '*']) AS genre FROM {{build_features}} WHERE skipped_ratio < 0.5)
WHERE genre IS NOT NULL
