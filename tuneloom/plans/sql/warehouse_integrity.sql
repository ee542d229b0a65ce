SELECT 'play_unknown_song' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (song_id NOT IN (SELECT song_id FROM songs)) AS bad_rows
FROM listening_records
UNION ALL
SELECT 'play_no_time', count(*), count(*) - count(played_at) FROM listening_records
UNION ALL
SELECT 'play_repeated', count(*), count(*) - count(DISTINCT (user_name, song_id, played_at))
FROM listening_records
UNION ALL
SELECT 'song_no_artist', count(*), count(*) - count(artist_id) FROM songs
UNION ALL
SELECT 'song_unknown_artist', count(*), count(artist_id) FILTER (artist_id NOT IN (SELECT artist_id FROM artists))
FROM songs
UNION ALL
SELECT 'song_stale_flag', count(*),
       count(*) FILTER (NOT is_listened_before AND song_id IN (SELECT song_id FROM listening_records))
FROM songs
UNION ALL
SELECT 'artist_no_genre', count(*), count(*) - count(*) FILTER (genre_id IN (SELECT genre_id FROM genres))
FROM artists
UNION ALL
SELECT 'artist_repeated_name', count(*), count(artist_name) - count(DISTINCT upper(trim(artist_name, ' ')))
FROM artists
