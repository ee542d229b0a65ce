"""Streaming jobs for catalog responses, delivered as Parquet files with the response table schema."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tuneloom import schemas
from tuneloom.operators import answers, releases
from tuneloom.operators.ranking import first_row_per_key
from tuneloom.plans.releases import FIRST_WEEK
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources.key_index import KeyIndex
from tuneloom.sources.warehouse import Warehouse
from tuneloom.streaming.landing import Landing


def stream_new_releases(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str,
    landing: Landing,
    *,
    since: str = FIRST_WEEK,
) -> DataFrame:
    """Insert tracks from albums released on or after ``since`` into ``songs`` as album responses arrive.

    Unlike the weekly load, this accepts releases no matter how late they arrive. Returns all songs inserted
    by the stream, with the ``response_id`` of the response that first listed them.

    Each batch looks up artists, albums and songs by key, so the amount it reads does not grow with those tables.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    is_recent = col("release_date") >= date.fromisoformat(since).isoformat()
    make_index = partial(KeyIndex, warehouse, user="new_releases")

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        def get_followed_artist_albums() -> DataFrame:
            parsed_responses = answers.parse_responses(
                responses, schemas.LIST_RESPONSE_SCHEMA
            )
            recent_albums = releases.explode_albums(
                parsed_responses, ["catalog_artist_id", "response_id"]
            ).filter(is_recent)
            followed_artists = make_index(
                "followed_artists", ["catalog_artist_id", "artist_id"]
            ).matching(responses)
            return materialize(
                releases.get_earliest_listings(recent_albums, followed_artists)
            )

        albums, track_response_index = run_concurrently(
            spark,
            get_followed_artist_albums,
            lambda: make_index(
                "album_track_responses", ["lookup_key", "response_id", "status", "body"]
            ),
        )
        track_responses = track_response_index.matching(
            albums.selectExpr("album_id AS lookup_key")
        )
        albums_with_tracks = answers.look_up(
            albums, "album_id", track_responses, schemas.LIST_RESPONSE_SCHEMA
        )
        songs = releases.to_unheard_songs(
            releases.explode_tracks(albums_with_tracks, albums.columns), "response_id"
        )
        warehouse.insert_absent("songs", songs, ["song_id"])

    stream_df = landing.read(spark, schemas.RESPONSE_SCHEMA).withColumnRenamed(
        "lookup_key", "catalog_artist_id"
    )
    landing.run(warehouse, "new_releases", stream_df, process_batch)
    return warehouse.read_or_empty(
        "songs", f"{schemas.SONG_SCHEMA}, response_id BIGINT"
    ).filter("response_id IS NOT NULL")


def stream_track_catalog(
    spark: SparkSession, data_dir: str | None, output_dir: str, landing: Landing
) -> DataFrame:
    """Upsert each track's latest usable response into ``latest_tracks``, regardless of arrival order.

    Unusable responses are recorded in ``unusable_track_answers`` and never remove existing data.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        tracks = materialize(
            answers.with_track_fields(
                answers.parse_responses(responses, schemas.TRACK_RESPONSE_SCHEMA)
            )
        )
        unusable_responses = tracks.filter("NOT usable").select(
            "response_id", "track_id", "status"
        )
        warehouse.append(
            "unusable_track_answers", unusable_responses, ("stream", batch_id)
        )
        latest_tracks = first_row_per_key(
            tracks.filter("usable"), ["track_id"], [desc("response_id")]
        )
        warehouse.append(
            "latest_tracks", latest_tracks.select(*answers.TRACK_COLUMNS, "response_id")
        )

    stream_df = landing.read(spark, schemas.RESPONSE_SCHEMA).withColumnRenamed(
        "lookup_key", "track_id"
    )
    landing.run(warehouse, "track_catalog", stream_df, process_batch)
    return warehouse.read_or_empty("latest_tracks")
