"""Recommendation jobs for a single listener group, and jobs that expose each intermediate stage.

They read the stored ``song_features`` table, and build it only if none exists for the group.
A genre of None or "*" matches any genre.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from tuneloom.functions import scoring
from tuneloom.functions.scoring import DEFAULT_SEED
from tuneloom.functions.times import TIMES_OF_DAY
from tuneloom.operators import playlists, pools
from tuneloom.operators.features import listener_column
from tuneloom.plans.features import (
    DEFAULT_GROUP,
    build_played_song_features,
    songs_with_genres,
    load_or_build_features,
)
from tuneloom.runtime import materialize
from tuneloom.sources.text_files import write_queue
from tuneloom.sources.warehouse import Warehouse

DEFAULT_TIME_OF_DAY = "night"
DEFAULT_GENRE = "alternative"

_GENRE_KEYS = ["genre"]


def _build_genre_pools(
    eligible: DataFrame, listeners: Sequence[str], time_of_day: str, underground: bool
) -> DataFrame:
    return pools.rank_pools(
        pools.scored_songs(eligible, listeners, [time_of_day], [underground]),
        _GENRE_KEYS,
    )


def _select_candidates(
    group_pools: DataFrame, features: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Select discovery candidates, filtering to the few artists in the materialized pools before any shuffle."""
    return pools.discovery_candidates(
        group_pools, features.join(group_pools, "artist_id", "left_semi"), keys, seed
    )


def generate_playlist(
    features: DataFrame,
    listeners: Sequence[str],
    time_of_day: str = DEFAULT_TIME_OF_DAY,
    genre: str | None = DEFAULT_GENRE,
    discovery: bool = True,
    underground: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the group's playlist and return the matching rows of the stored feature table."""
    pool = _build_genre_pools(
        pools.eligible_in_genre(features, genre), listeners, time_of_day, underground
    )
    pool = materialize(pool).withColumn("discovery", lit(discovery))
    candidates = _select_candidates(
        pool.filter("discovery"), features, _GENRE_KEYS, seed
    )
    sampled = pools.sample_playlists(pool, candidates, _GENRE_KEYS, seed)
    # Safe to broadcast: the sample has at most PLAYLIST_SIZE rows.
    return features.join(broadcast(sampled), "song_id", "left_semi")


def genre_score_medians(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
) -> DataFrame:
    """Return the medians used to impute preference scores, and the mean popularity, per genre and overall."""
    features = load_or_build_features(Warehouse(spark, data_dir, output_dir), listeners)
    return pools.genre_statistics(
        pools.eligible_by_genre(features, and_overall=True), listeners
    )


def score_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
) -> DataFrame:
    """Score every previously played song with a low skip rate within its genre, for all three times of day."""
    features = load_or_build_features(Warehouse(spark, data_dir, output_dir), listeners)
    songs = pools.with_genre_statistics(pools.eligible_by_genre(features), listeners)
    mean_pref = pools.mean_preference_score(listeners)
    return songs.filter("is_listened_before").select(
        "song_id",
        "artist_id",
        "genre_name",
        *(
            pools.filled_score(listener).alias(f"{listener}_score")
            for listener in listeners
        ),
        sum(
            listener_column(listener).isNull().cast("int") for listener in listeners
        ).alias("filled_scores"),
        *(
            scoring.song_score(scoring.time_fit(lit(time)), mean_pref).alias(
                f"{time}_score"
            )
            for time in TIMES_OF_DAY
        ),
    )


def underground_songs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find songs with a low skip rate and a popularity below their genre's average."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    eligible = pools.eligible_by_genre(
        build_played_song_features(warehouse, warehouse.read("listening_records"))
    )
    eligible = materialize(
        eligible.select("song_id", "genre", "popularity", "skipped_ratio")
    )
    underground = pools.with_genre_statistics(eligible).filter(scoring.is_underground())
    return underground.selectExpr(
        "song_id",
        "genre AS genre_name",
        "popularity",
        "skipped_ratio",
        "mean_popularity",
    )


def top_pool(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
    time_of_day: str = DEFAULT_TIME_OF_DAY,
    genre: str | None = DEFAULT_GENRE,
    underground: bool = False,
) -> DataFrame:
    """Rank the group's top 100 previously played songs for a genre and time of day, at most 15 per artist."""
    pools.validate_time_of_day(time_of_day)
    features = load_or_build_features(Warehouse(spark, data_dir, output_dir), listeners)
    pool = _build_genre_pools(
        pools.eligible_in_genre(features, genre), listeners, time_of_day, underground
    )
    return pool.select("song_id", "artist_id", "score", "pool_rank")


def discovery_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
    time_of_day: str = DEFAULT_TIME_OF_DAY,
    underground: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """List the unplayed songs that discovery mode samples from, per genre and overall."""
    pools.validate_time_of_day(time_of_day)
    features = load_or_build_features(Warehouse(spark, data_dir, output_dir), listeners)
    eligible = pools.eligible_by_genre(features, and_overall=True)
    genre_pools = _build_genre_pools(eligible, listeners, time_of_day, underground)
    candidates = _select_candidates(
        materialize(genre_pools), features, _GENRE_KEYS, seed
    )
    return candidates.select("genre", "song_id", "artist_id", "best_pool_rank")


def recommendation_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
    time_of_day: str = DEFAULT_TIME_OF_DAY,
) -> DataFrame:
    """Count the songs remaining per genre after each recommender stage, to diagnose short playlists."""
    pools.validate_time_of_day(time_of_day)
    warehouse = Warehouse(spark, data_dir, output_dir)
    features = load_or_build_features(warehouse, listeners)
    genre_pools = _build_genre_pools(
        pools.eligible_by_genre(features), listeners, time_of_day, underground=False
    )
    return pools.compute_funnel(features, genre_pools, warehouse.read("genres"))


def recommend_playlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
    time_of_day: str = DEFAULT_TIME_OF_DAY,
    genre: str | None = DEFAULT_GENRE,
    discovery: bool = True,
    underground: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a playlist of up to 30 songs for the group, and write their feature rows to ``recommendations``.

    With ``discovery``, 10 of them are unplayed songs by the pool's artists. With ``underground``, the
    previously played songs have below-average popularity. The result is deterministic for a given seed.
    """
    pools.validate_time_of_day(time_of_day)
    warehouse = Warehouse(spark, data_dir, output_dir)
    features = load_or_build_features(warehouse, listeners)
    playlist = generate_playlist(
        features, listeners, time_of_day, genre, discovery, underground, seed
    )
    return warehouse.replace("recommendations", playlist)


def export_playlist_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    playlist_id: int = 1,
) -> DataFrame:
    """Export the song IDs of the stored recommendations as a JSON queue for publishing.

    Writes to ``<output_dir>/playlists/<playlist_id>/queue.json``. If no recommendations exist
    yet, they are first generated with the default settings.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if not warehouse.has("recommendations"):
        recommend_playlist(spark, data_dir, warehouse.output_dir)
    queue = playlists.build_queues(warehouse.read("recommendations", "song_id STRING"))
    write_queue(queue.select("song_ids_json"), warehouse.output_dir, playlist_id)
    return queue.select(
        "song_ids_json", F.size("song_ids").cast("bigint").alias("song_count")
    )


def recommend_all_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    listeners: Sequence[str] = DEFAULT_GROUP,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the group's playlist for every genre, time of day and mode to ``playlists_by_setting``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    features = load_or_build_features(warehouse, listeners)
    eligible = pools.eligible_by_genre(features, and_overall=True)
    ranked = pools.rank_pools(
        pools.scored_songs(eligible, listeners, TIMES_OF_DAY, [False, True]),
        pools.SETTING_COLUMNS,
    )
    all_pools = pools.explode_values(materialize(ranked), "discovery", [False, True])
    keys = ["genre", "time_of_day", "discovery", "underground"]
    candidates = _select_candidates(all_pools.filter("discovery"), features, keys, seed)
    return warehouse.replace(
        "playlists_by_setting",
        pools.sample_playlists(all_pools, candidates, keys, seed),
    )


def sample_songs_per_genre(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = scoring.PLAYLIST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of songs per genre. Songs without a genre form one group."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    songs = songs_with_genres(warehouse).select("song_id", "genre_name")
    return pools.draw(songs, ["genre_name"], size, "pool", seed, "draw_rank")
