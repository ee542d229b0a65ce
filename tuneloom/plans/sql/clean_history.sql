SELECT * EXCLUDE (file_path) FROM {{exported_plays}}
