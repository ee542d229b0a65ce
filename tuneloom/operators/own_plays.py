"""Features, pools and candidates computed for each party from its own members' plays only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, col, count

from tuneloom.functions import scoring
from tuneloom.operators import features, pools, requests
from tuneloom.operators.ranking import join_top_rows, with_row_number
from tuneloom.operators.requests import GROUP_KEY
from tuneloom.operators.skew import join_aggregates, join_salted, repartition_for_fanout
from tuneloom.runtime import materialize

_PARTY_ARTIST_KEY = ["party_id", "artist_id"]
_PARTY_GENRE_KEY = ["party_id", "genre"]


def party_songs(
    members: DataFrame, song_counts: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return the rows of ``songs`` that each party has played, with ``plays`` and ratios over its members only.

    A listener's songs fan out to each of their parties and are repartitioned before aggregation.
    One shuffle by song serves both the join and the aggregation. A popular song adds one row per party and member.
    """
    played = repartition_for_fanout(
        join_salted(members, song_counts, ["user_name"], "song_id"), "song_id"
    ).join(songs, "song_id")
    counts = played.groupBy("party_id", *songs.columns).agg(*features.sum_play_counts())
    return counts.select("party_id", *songs.columns, "plays", *features.ratio_columns())


def party_features(
    members: DataFrame, song_counts: DataFrame, songs: DataFrame
) -> DataFrame:
    """Return ``party_songs`` with the number of members who played each artist and their mean preference score."""
    by_artist = (
        join_salted(
            members,
            features.compute_preference_scores(song_counts, songs),
            ["user_name"],
            "artist_id",
        )
        .groupBy(*_PARTY_ARTIST_KEY)
        .agg(
            count("*").alias("scored_members"),
            avg("user_pref_score").alias("mean_score"),
        )
    )
    played = party_songs(members, song_counts, songs.select("song_id", "artist_id"))
    return join_aggregates(played, by_artist, _PARTY_ARTIST_KEY, "left").selectExpr(
        "party_id",
        "song_id",
        "plays",
        *features.RATIOS,
        "artist_id",
        "int(coalesce(scored_members, 0)) AS scored_members",
        "mean_score",
    )


def rank_pools(
    group_members: DataFrame, played: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Build each group's ranked pool from its party's ``party_songs``."""
    requested_genres = materialize(group_members.select(*_PARTY_GENRE_KEY).distinct())
    eligible = pools.eligible_by_genre(played, and_overall=True).join(
        requested_genres, _PARTY_GENRE_KEY, "left_semi"
    )
    eligible = materialize(eligible.drop("genre_name", "plays", "skipped_ratio"))
    baselines, lifts = requests.compute_group_preferences(
        group_members, preferences, eligible, _PARTY_GENRE_KEY
    )

    popularity = eligible.groupBy(*_PARTY_GENRE_KEY).agg(
        avg("popularity").alias("mean_popularity")
    )
    songs = join_aggregates(
        eligible, baselines.join(popularity, _PARTY_GENRE_KEY), _PARTY_GENRE_KEY
    )
    filtered = songs.filter(~col("underground") | scoring.is_underground())
    with_fit = filtered.withColumn("fit", scoring.time_fit(col("time_of_day")))
    return pools.rank_pools(
        requests.with_score(
            join_aggregates(with_fit, lifts, ["group_id", "artist_id"], "left")
        ),
        GROUP_KEY,
    )


def sample_unplayed_candidates(
    group_pools: DataFrame, played: DataFrame, songs: DataFrame, seed: int
) -> DataFrame:
    """For each pool, sample songs by its artists that no member has played.

    Each artist's songs are read in sampling order, just far enough to fill the sample even if the party's
    played songs all sort first. Played songs are excluded in one shuffle by pool, which sampling reuses.
    Sampling keys are larger than the song id they are hashed from, so they are recomputed after the shuffle.
    """
    artists = materialize(
        pools.pool_artists(group_pools, ["group_id", "party_id"]).drop("best_pool_rank")
    )
    song_key = [*GROUP_KEY, "artist_id", "song_id"]
    played_songs = materialize(
        played.join(artists, _PARTY_ARTIST_KEY).select(*song_key)
    )
    limits = played_songs.groupBy(*GROUP_KEY, "artist_id").agg(
        (count("*") + scoring.CANDIDATE_LIMIT).alias("depth")
    )
    keyed_songs = pools.with_sampling_keys(songs, seed).drop("discovery_lot")
    ranked_songs = with_row_number(
        keyed_songs, ["artist_id"], ["limit_lot"], "position"
    )
    candidates = join_top_rows(
        materialize(limits),
        ranked_songs,
        ["artist_id"],
        scoring.CANDIDATE_LIMIT,
        "group_id",
    )

    combined = candidates.selectExpr(*song_key, "false AS own").union(
        played_songs.selectExpr(*song_key, "true AS own")
    )
    unplayed = (
        repartition_for_fanout(combined, *GROUP_KEY)
        .groupBy(*song_key)
        .agg(bool_or("own").alias("own"))
        .filter("NOT own")
    )
    return pools.sample_candidates(
        pools.with_sampling_keys(unplayed, seed, GROUP_KEY), GROUP_KEY
    )
