"""Jobs that process every group in ``playlist_requests`` in one run.

Requests with no members or an unknown time of day are written to ``rejected_requests`` and do not fail the job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tuneloom.functions.scoring import DEFAULT_SEED
from tuneloom.functions.times import played_before
from tuneloom.operators import features, own_plays, pools, requests
from tuneloom.operators.requests import GROUP_KEY
from tuneloom.operators.skew import join_aggregates
from tuneloom.plans.features import build_played_song_features, songs_with_genres
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources.warehouse import Warehouse

# Plays on or after this date form the holdout set for backtesting the recommender or a model.
HOLDOUT_START = "2025-04-01"


def _validate_requests(warehouse: Warehouse) -> DataFrame:
    validated = requests.with_defaults(warehouse.read("playlist_requests"))
    warehouse.report("rejected_requests", validated.filter("verdict <> 'ok'"))
    return validated


def _read_valid_requests(warehouse: Warehouse) -> DataFrame:
    return requests.with_defaults(warehouse.read("playlist_requests")).filter(
        "verdict = 'ok'"
    )


def _assign_requests(
    warehouse: Warehouse, assign: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    valid = _read_valid_requests(warehouse)
    return run_concurrently(
        warehouse.spark,
        lambda: materialize(assign(valid)),
        lambda: _validate_requests(warehouse),
    )[0]


def _count_member_song_plays(warehouse: Warehouse, plays: DataFrame) -> DataFrame:
    members = (
        _read_valid_requests(warehouse)
        .select(explode("members").alias("user_name"))
        .distinct()
    )
    return features.listener_song_counts(
        join_aggregates(plays, members, "user_name", "left_semi")
    )


def _build_shared_catalog_pools(
    warehouse: Warehouse, plays: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with their assigned groups, and each group's ranked pool."""
    assigned, eligible, prefs = run_concurrently(
        warehouse.spark,
        lambda: _assign_requests(warehouse, requests.assign_groups),
        lambda: materialize(
            pools.eligible_by_genre(
                build_played_song_features(warehouse, plays), and_overall=True
            )
        ),
        lambda: features.compute_preference_scores(
            _count_member_song_plays(warehouse, plays), warehouse.read("songs")
        ),
    )
    return assigned, requests.shared_catalog_pools(
        requests.explode_group_members(assigned), eligible, prefs
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request, apply defaults, count members with no plays and flag unknown genres."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    validated = _validate_requests(warehouse)
    members = validated.select("playlist_id", explode("members").alias("user_name"))
    listeners = warehouse.read("listening_records").select("user_name").distinct()
    inactive_counts = (
        join_aggregates(members, listeners, "user_name", "left_anti")
        .groupBy("playlist_id")
        .count()
    )
    genres = (
        warehouse.read("genres")
        .selectExpr("genre_name AS genre", "true AS listed")
        .distinct()
    )
    return join_aggregates(
        validated.join(inactive_counts, "playlist_id", "left"), genres, "genre", "left"
    ).selectExpr(
        "playlist_id",
        "verdict",
        "member_count",
        "int(coalesce(count, 0)) AS silent_members",
        "genre IS NULL OR listed IS NOT NULL AS known_genre",
        "discovery",
        "underground",
    )


def request_pools(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top 100 previously played songs for each request, based on its members and settings."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assigned, ranked = _build_shared_catalog_pools(
        warehouse, warehouse.read("listening_records")
    )
    return requests.fan_out_to_requests(ranked.drop("party_id", "discovery"), assigned)


def recommend_for_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a playlist of up to 30 songs per request, and write the playlists to ``request_playlists``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assigned, ranked = _build_shared_catalog_pools(
        warehouse, warehouse.read("listening_records")
    )
    ranked = materialize(ranked)
    songs = warehouse.read("songs")
    candidates = pools.discovery_candidates(
        ranked.filter("discovery"), songs, GROUP_KEY, seed
    )
    sampled = pools.sample_playlists(ranked, candidates, GROUP_KEY, seed).join(
        songs, "song_id"
    )
    group_playlists = sampled.select(
        "group_id", "song_id", "song_name", "artist_id", "origin"
    )
    return warehouse.replace(
        "request_playlists", requests.fan_out_to_requests(group_playlists, assigned)
    )


def request_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute song features for each request from its members' plays, and write them to ``request_features``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    assigned, song_counts = run_concurrently(
        spark,
        lambda: _assign_requests(warehouse, requests.assign_parties),
        lambda: materialize(
            _count_member_song_plays(warehouse, warehouse.read("listening_records"))
        ),
    )
    by_party = own_plays.party_features(
        requests.explode_party_members(assigned), song_counts, warehouse.read("songs")
    )
    return warehouse.replace(
        "request_features", requests.fan_out_to_requests(by_party, assigned, "party_id")
    )


def recommend_from_own_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each request's playlist using only its members' plays, and write it to ``own_play_playlists``.

    Skip rates, time-of-day ratios and whether a song counts as played are all computed per group.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    assigned, song_counts = run_concurrently(
        spark,
        lambda: _assign_requests(warehouse, requests.assign_groups),
        lambda: materialize(
            _count_member_song_plays(warehouse, warehouse.read("listening_records"))
        ),
    )
    members = requests.explode_party_members(assigned)
    songs = warehouse.read("songs")
    song_metadata = songs_with_genres(warehouse).select(
        "song_id", "artist_id", "genre_name", "popularity"
    )
    played_songs, prefs = run_concurrently(
        spark,
        lambda: materialize(own_plays.party_songs(members, song_counts, song_metadata)),
        lambda: features.compute_preference_scores(song_counts, songs),
    )
    ranked = materialize(
        own_plays.rank_pools(
            requests.explode_group_members(assigned), played_songs, prefs
        )
    )
    candidates = own_plays.sample_unplayed_candidates(
        ranked.filter("discovery"), played_songs, songs, seed
    )
    sampled = pools.sample_playlists(ranked, candidates, GROUP_KEY, seed)
    return warehouse.replace(
        "own_play_playlists", requests.fan_out_to_requests(sampled, assigned)
    )


def backtest_request_pools(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = HOLDOUT_START
) -> DataFrame:
    """Build each request's pool from plays before ``cutoff``, and count its songs played in the holdout period."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    plays = warehouse.read("listening_records")
    assigned, ranked = _build_shared_catalog_pools(
        warehouse, plays.filter(played_before(cutoff))
    )
    hits = requests.count_pool_hits(
        ranked,
        requests.explode_group_members(assigned),
        plays.filter(~played_before(cutoff)),
    )
    return join_aggregates(
        assigned.select("playlist_id", "group_id"), hits, GROUP_KEY
    ).drop("group_id")
