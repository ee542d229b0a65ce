SELECT user_name, song_id, artist_id, user_pref_score,
       row_number() OVER (PARTITION BY user_name ORDER BY listen_count DESC, song_id)::INT AS release_rank
FROM {{load_new_releases}}
JOIN {{listener_artist_preferences}} USING (artist_id)
WHERE inserted
QUALIFY release_rank <= 10
