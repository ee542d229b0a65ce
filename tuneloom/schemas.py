"""Explicit schemas for the tables and JSON documents. Input schemas are never inferred."""

PLAY_SCHEMA = "played_at TIMESTAMP, song_id STRING, user_name STRING, skipped BOOLEAN"
PLAY_COLUMNS = ["played_at", "song_id", "user_name", "skipped"]
PLAY_KEY_COLUMNS = ["user_name", "song_id", "played_at"]

SONG_SCHEMA = (
    "song_id STRING, song_name STRING, artist_id BIGINT, album STRING, album_id STRING, duration_ms BIGINT, "
    "explicit BOOLEAN, popularity INT, release_date STRING, is_listened_before BOOLEAN"
)
CATALOG_FIELDS = [
    "album",
    "album_id",
    "duration_ms",
    "explicit",
    "popularity",
    "release_date",
]
SONG_COLUMNS = [
    "song_id",
    "song_name",
    "artist_id",
    *CATALOG_FIELDS,
    "is_listened_before",
]

RESPONSE_SCHEMA = "response_id BIGINT, lookup_key STRING, status INT, body STRING, fetched_at TIMESTAMP"

TABLE_SCHEMAS = {
    # Input tables.
    "listening_records": f"{PLAY_SCHEMA}, loaded_at TIMESTAMP",
    "songs": SONG_SCHEMA,
    "artists": "artist_id BIGINT, artist_name STRING, genre_id BIGINT",
    "genres": "genre_id BIGINT, genre_name STRING, keywords ARRAY<STRING>",
    "export_files": "file_path STRING, file_text STRING, landed_at TIMESTAMP",
    "tag_responses": RESPONSE_SCHEMA,
    "track_responses": RESPONSE_SCHEMA,
    "album_responses": RESPONSE_SCHEMA,
    "album_track_responses": RESPONSE_SCHEMA,
    "service_replies": (
        "reply_id BIGINT, service STRING, lookup_key STRING, status INT, body STRING, valid_from TIMESTAMP"
    ),
    "followed_artists": "artist_id BIGINT, catalog_artist_id STRING",
    "playlist_requests": (
        "playlist_id BIGINT, listeners ARRAY<STRING>, time_of_day STRING, genre STRING, "
        "discovery BOOLEAN, underground BOOLEAN"
    ),
    "playlist_files": "file_id BIGINT, playlist_id BIGINT, kind STRING, file_text STRING, saved_at TIMESTAMP",
    # State tables, which start empty and accumulate across runs.
    "heard_artists": "artist STRING",
    "play_counts": (
        "song_id STRING, user_name STRING, plays BIGINT, skips BIGINT, morning_plays BIGINT, afternoon_plays BIGINT, "
        "night_plays BIGINT, loaded_at TIMESTAMP, new_plays BIGINT, listeners ARRAY<STRING>, dayparts STRING"
    ),
    "pending_lookups": "service STRING, lookup_key STRING, attempts BIGINT, reason STRING",
    "loaded_weeks": "week_start DATE",
    "track_lookups": "lookup_key STRING, status INT, body STRING, error STRING, run_at TIMESTAMP, is_live BOOLEAN",
    "erased_listeners": "name_digest STRING",
    "initialised_playlists": "playlist_id BIGINT",
    "playlist_ledgers": "playlist_id BIGINT, song_id STRING",
    "playlist_additions": (
        "playlist_id BIGINT, remote_id STRING, file_id BIGINT, queue_position INT, song_id STRING, "
        "track_uri STRING, sync_mode STRING"
    ),
    "playlist_creations": "playlist_id BIGINT, remote_id STRING, error STRING, run_number INT",
    "playlist_deliveries": (
        "playlist_id BIGINT, remote_id STRING, song_ids ARRAY<STRING>, created BOOLEAN, earlier_songs BIGINT, "
        "error STRING, run_number INT"
    ),
    "landed_files": "file_path STRING, outcome STRING",
    "landed_plays": (
        "played_at TIMESTAMP, song_id STRING, song STRING, artist STRING, album STRING, skipped BOOLEAN, "
        "user_name STRING, file_path STRING"
    ),
    "distinct_plays": f"{PLAY_SCHEMA}, loaded_at TIMESTAMP",
    "song_ratios": (
        "song_id STRING, plays BIGINT, skipped_ratio DOUBLE, morning_ratio DOUBLE, afternoon_ratio DOUBLE, "
        "night_ratio DOUBLE, last_played_at TIMESTAMP, batch_id BIGINT"
    ),
    "listener_preferences": (
        "user_name STRING, in_catalog BOOLEAN, artist_id BIGINT, listen_count BIGINT, total_listens BIGINT, "
        "raw_pref DOUBLE, user_pref_score DOUBLE, batch_id BIGINT"
    ),
    "weekly_genre_plays": (
        "week_start DATE, time_bucket STRING, genre_name STRING, plays BIGINT, skips BIGINT, batch_id BIGINT"
    ),
    "latest_tracks": (
        "track_id STRING, track_name STRING, artist STRING, album STRING, album_id STRING, "
        "duration_ms BIGINT, explicit BOOLEAN, popularity INT, release_date STRING, response_id BIGINT"
    ),
}

# Key columns and version column of each upserted table. The highest version is a key's current row.
UPSERT_KEYS = {
    "song_ratios": (["song_id"], "batch_id"),
    "listener_preferences": (["user_name", "in_catalog", "artist_id"], "batch_id"),
    "weekly_genre_plays": (["week_start", "time_bucket", "genre_name"], "batch_id"),
    "latest_tracks": (["track_id"], "response_id"),
}

# Partition expressions for compacted table directories, so that a batch reads only the days it covers.
SHARD_EXPRESSIONS = {
    "distinct_plays": "int(coalesce(unix_seconds(played_at) DIV 86400, 0))"
}

# Fields read from history exports and service responses, named as in the source systems.
HISTORY_FILE_SCHEMA = (
    "ARRAY<STRUCT<ts STRING, master_metadata_track_name STRING, master_metadata_album_artist_name STRING, "
    "master_metadata_album_album_name STRING, spotify_track_uri STRING, skipped BOOLEAN>>"
)
TAG_RESPONSE_SCHEMA = "STRUCT<toptags STRUCT<tag ARRAY<STRUCT<name STRING>>>>"

# Array elements are read as strings and parsed individually, so a malformed element doesn't affect the others.
TRACK_RESPONSE_SCHEMA = (
    "STRUCT<name STRING, artists ARRAY<STRING>, album STRUCT<id STRING, name STRING, release_date STRING>, "
    "duration_ms BIGINT, explicit BOOLEAN, popularity INT>"
)
LIST_RESPONSE_SCHEMA = "STRUCT<items ARRAY<STRING>>"
ARTIST_ITEM_SCHEMA = "name STRING"
ALBUM_ITEM_SCHEMA = "id STRING, name STRING, release_date STRING, album_group STRING, markets ARRAY<STRING>"
TRACK_ITEM_SCHEMA = (
    "id STRING, name STRING, duration_ms BIGINT, explicit BOOLEAN, popularity INT"
)
