"""Build ranked song pools from a group's feature table, and sample playlists from them.

Settings are stored as columns, so the same query plan handles a single playlist or every combination at once.
``keys`` lists the columns that identify a pool.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    median,
    when,
)

from tuneloom.functions import scoring
from tuneloom.functions.times import TIMES_OF_DAY
from tuneloom.operators.features import listener_column
from tuneloom.operators.ranking import top_n_per_group
from tuneloom.operators.skew import join_replicated, repartition_for_fanout

SETTING_COLUMNS = ["genre", "time_of_day", "underground"]


def validate_time_of_day(time_of_day: str) -> None:
    """Raise ``ValueError`` if ``time_of_day`` is not supported for scoring."""
    if time_of_day not in TIMES_OF_DAY:
        raise ValueError(
            f"Unknown time of day {time_of_day!r}; expected one of {', '.join(TIMES_OF_DAY)}."
        )


def eligible_by_genre(features: DataFrame, and_overall: bool = False) -> DataFrame:
    """Return eligible songs with their ``genre``. If ``and_overall``, also emit each under the wildcard "*"."""
    genre = col("genre_name")
    if and_overall:
        genre = explode(array(genre, lit(scoring.ANY_GENRE)))
    return (
        features.filter(scoring.is_eligible())
        .withColumn("genre", genre)
        .filter("genre IS NOT NULL")
    )


def eligible_in_genre(features: DataFrame, genre: str | None) -> DataFrame:
    """Return the eligible songs in ``genre``, or all eligible songs if it is None or "*"."""
    if genre is None or genre == scoring.ANY_GENRE:
        return eligible_by_genre(features, and_overall=True).filter(
            col("genre") == scoring.ANY_GENRE
        )
    return eligible_by_genre(features).filter(col("genre") == genre)


def genre_statistics(eligible: DataFrame, listeners: Sequence[str] = ()) -> DataFrame:
    """Compute the eligible song count, each listener's median score (0 if none) and mean popularity per ``genre``.

    The exact median keeps one counter per distinct value. A listener with n plays has fewer than
    sqrt(2n) distinct scores, so the aggregation buffer stays small regardless of genre size.
    """
    medians = [
        coalesce(median(listener_column(listener)), lit(0.0)).alias(
            f"{listener}_median"
        )
        for listener in listeners
    ]
    return eligible.groupBy("genre").agg(
        count("*").alias("eligible_songs"),
        *medians,
        avg("popularity").alias("mean_popularity"),
    )


def with_genre_statistics(
    eligible: DataFrame, listeners: Sequence[str] = ()
) -> DataFrame:
    """Join each eligible song to the ``genre_statistics`` for its genre.

    The statistics are one row per genre and are broadcast: a shuffle by genre would send all "*" rows to one task.
    """
    return eligible.join(broadcast(genre_statistics(eligible, listeners)), "genre")


def filled_score(listener: str) -> Column:
    """Return the listener's score for a song's artist, imputing their median for artists they never played."""
    return coalesce(listener_column(listener), listener_column(listener, "median"))


def mean_preference_score(listeners: Sequence[str]) -> Column:
    """Return the mean of the listeners' median-imputed scores."""
    return sum(map(filled_score, listeners)) / len(listeners)


def explode_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Replicate each row once per item in a small list of ``values``, storing the item in ``column``."""
    return df.withColumn(column, explode(lit(list(values))))


def filter_familiar_songs(
    songs: DataFrame,
    times_of_day: Sequence[str] = TIMES_OF_DAY,
    underground: Sequence[bool] = (False, True),
) -> DataFrame:
    """Return previously heard songs matching each setting, with their time ``fit``. Requires genre statistics."""
    matching = explode_values(
        songs.filter("is_listened_before"), "underground", underground
    )
    matching = matching.filter(~col("underground") | scoring.is_underground())
    by_time_of_day = explode_values(matching, "time_of_day", times_of_day)
    return by_time_of_day.withColumn("fit", scoring.time_fit(col("time_of_day")))


def scored_songs(
    eligible: DataFrame,
    listeners: Sequence[str],
    times_of_day: Sequence[str],
    underground: Sequence[bool],
) -> DataFrame:
    """Compute the group's ``score`` for each familiar song and setting."""
    songs = with_genre_statistics(eligible, listeners)
    if len(times_of_day) * len(underground) > 1:
        songs = repartition_for_fanout(songs, "song_id")
    familiar = filter_familiar_songs(songs, times_of_day, underground)
    score = scoring.song_score(col("fit"), mean_preference_score(listeners))
    return familiar.select(
        *SETTING_COLUMNS, "song_id", "artist_id", score.alias("score")
    )


def cap_per_artist(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each artist's top songs so no artist dominates a pool. Null artist ids count as one artist."""
    return top_n_per_group(
        scored,
        [*keys, "artist_id"],
        scoring.score_sort_order(),
        scoring.SONGS_PER_ARTIST,
    )


def best_songs(capped: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the top-scoring songs for each pool, with a 1-based ``pool_rank``."""
    return top_n_per_group(
        capped, keys, scoring.score_sort_order(), scoring.POOL_SIZE, "pool_rank"
    )


def rank_pools(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the per-artist cap, then select and rank each pool's top songs."""
    return best_songs(cap_per_artist(scored, keys), keys)


def draw(
    songs: DataFrame,
    keys: Sequence[str],
    n: int,
    stage: str,
    seed: int,
    rank_col: str = "",
) -> DataFrame:
    """Return a deterministic uniform sample of up to ``n`` songs per key."""
    return top_n_per_group(songs, keys, [scoring.lot(stage, seed)], n, rank_col)


def pool_artists(pools: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pool's non-null artists, with the ``best_pool_rank`` of their songs."""
    songs_with_artist = pools.filter("artist_id IS NOT NULL")
    return songs_with_artist.groupBy(*keys, "artist_id").agg(
        F.min("pool_rank").alias("best_pool_rank")
    )


def with_sampling_keys(
    songs: DataFrame, seed: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return songs that have an artist id, with ``keep_cols`` and sampling keys for both discovery stages."""
    sampling_keys = [
        scoring.lot(stage, seed).alias(f"{stage}_lot")
        for stage in ["limit", "discovery"]
    ]
    return songs.filter("artist_id IS NOT NULL").select(
        *keep_cols, "song_id", "artist_id", *sampling_keys
    )


def sample_candidates(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample up to ``CANDIDATE_LIMIT`` candidates per key, as the first stage of discovery."""
    return top_n_per_group(candidates, keys, ["limit_lot"], scoring.CANDIDATE_LIMIT)


def discovery_candidates(
    pools: DataFrame, songs: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Sample unheard songs by each pool's artists.

    A song excluded from its artist's sample cannot be in any pool's sample. Sampling per artist first
    therefore gives the same result and avoids replicating a large catalog to every pool.
    Sampling keys are recomputed after the shuffle because they are larger than the id they are derived from.
    """
    artist_samples = sample_candidates(
        with_sampling_keys(songs.filter("NOT is_listened_before"), seed), ["artist_id"]
    )
    sampled_ids = artist_samples.select("artist_id", "song_id")
    candidates = repartition_for_fanout(
        join_replicated(
            pool_artists(pools, keys), sampled_ids, ["artist_id"], ", ".join(keys)
        ),
        *keys,
    )
    return sample_candidates(
        with_sampling_keys(candidates, seed, [*keys, "best_pool_rank"]), keys
    )


def sample_playlists(
    pools: DataFrame, candidates: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Sample each playlist's songs, with their ``origin`` and, for familiar songs, their ``score``.

    Pools with ``discovery`` set reserve slots for discovery candidates. A shortfall in either familiar
    or discovery songs is not filled from the other source.
    """
    familiar_slots = scoring.PLAYLIST_SIZE - when(
        col("discovery"), scoring.DISCOVERY_SIZE
    ).otherwise(0)
    familiar = draw(pools, keys, scoring.PLAYLIST_SIZE, "pool", seed, "drawn").filter(
        col("drawn") <= familiar_slots
    )
    discoveries = top_n_per_group(
        candidates, keys, ["discovery_lot"], scoring.DISCOVERY_SIZE
    )
    return familiar.selectExpr(
        *keys, "song_id", "'familiar' AS origin", "score"
    ).unionByName(
        discoveries.selectExpr(*keys, "song_id", "'discovery' AS origin"),
        allowMissingColumns=True,
    )


def compute_funnel(
    features: DataFrame, pools: DataFrame, genres: DataFrame
) -> DataFrame:
    """Count the songs remaining after each stage of playlist selection, per genre."""
    by_artist = features.groupBy("genre_name", "artist_id").agg(
        count("*").alias("song_count"),
        count("skipped_ratio").alias("played"),
        count_if(scoring.is_eligible()).alias("eligible"),
        count_if(scoring.is_eligible() & col("is_listened_before")).alias("familiar"),
        count_if(~col("is_listened_before")).alias("unheard"),
    )
    pool_counts = pools.groupBy(col("genre").alias("genre_name"), "artist_id").agg(
        count("*").alias("pooled")
    )
    by_genre = (
        by_artist.join(pool_counts, ["genre_name", "artist_id"], "left")
        .groupBy("genre_name")
        .agg(
            *(
                F.sum(stage).alias(stage)
                for stage in ["song_count", "played", "eligible", "familiar"]
            ),
            F.sum(least("familiar", lit(scoring.SONGS_PER_ARTIST))).alias("capped"),
            F.sum("pooled").alias("pooled"),
            count("pooled").alias("pool_artists"),
            F.sum(when(col("pooled") > 0, col("unheard"))).alias("candidates"),
        )
    )
    familiar_count = least(
        "pooled", lit(scoring.PLAYLIST_SIZE - scoring.DISCOVERY_SIZE)
    )
    discovery_count = least("candidates", lit(scoring.DISCOVERY_SIZE))
    all_genres = (
        genres.select("genre_name")
        .distinct()
        .join(by_genre, "genre_name", "left")
        .fillna(0)
    )
    return all_genres.withColumn("playlist_size", familiar_count + discovery_count)
