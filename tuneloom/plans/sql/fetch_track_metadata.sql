SELECT * FROM {{catalog_tracks}} WHERE track_id IN (SELECT song_id FROM {{exported_plays}})
