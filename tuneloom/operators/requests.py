"""Build pools and candidates for a batch of requests, each with its own members and settings.

Requests are deduplicated to avoid repeated computation. Requests with the same members form a *party*,
and those within a party that also have the same settings form a *group*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    lit,
    percentile,
    row_number,
    size,
    when,
)

from tuneloom.functions import scoring
from tuneloom.functions.times import TIMES_OF_DAY
from tuneloom.operators import pools
from tuneloom.operators.pools import SETTING_COLUMNS
from tuneloom.operators.ranking import join_top_rows, with_row_number, top_n_per_group
from tuneloom.operators.skew import (
    NUM_SALTS,
    join_aggregates,
    join_replicated,
    join_salted,
    repartition_for_fanout,
)
from tuneloom.runtime import materialize, materialize_all, run_concurrently

GROUP_KEY = ["group_id"]
GROUP_SETTINGS = ["group_id", "party_id", *SETTING_COLUMNS, "discovery", "member_count"]

# Sum member scores as decimals so the result does not depend on task completion order.
_EXACT_DECIMAL_TYPE = "DECIMAL(18, 17)"

# Fit values that differ by more than this yield different rounded scores for any shared preference score.
_TIE_TOLERANCE = 2 * 10.0**-scoring.SCORE_DECIMALS


def with_defaults(requests: DataFrame) -> DataFrame:
    """Deduplicate each request's ``members``, fill in default flags and add its validation status as ``verdict``."""
    members = array_sort(array_distinct(array_compact(coalesce("listeners", array()))))
    validation_status = (
        when(size("members") == 0, "no_listeners")
        .when(col("time_of_day").isin(*TIMES_OF_DAY), "ok")
        .otherwise("bad_time_of_day")
    )
    return requests.withColumn("members", members).select(
        "playlist_id",
        "members",
        size("members").alias("member_count"),
        "time_of_day",
        "genre",
        coalesce("discovery", lit(True)).alias("discovery"),
        coalesce("underground", lit(False)).alias("underground"),
        validation_status.alias("verdict"),
    )


def _with_shared_id(requests: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    return join_aggregates(
        requests, requests.groupBy(*keys).agg(F.min("playlist_id").alias(id_col)), keys
    )


def assign_parties(valid: DataFrame) -> DataFrame:
    """Add ``party_id``: the smallest playlist id among the requests with the same members."""
    return _with_shared_id(valid, ["members"], "party_id")


def assign_groups(valid: DataFrame) -> DataFrame:
    """Add ``party_id`` and ``group_id``, and replace null genres with the wildcard "*".

    A request for a genre literally named "*" refers to an unknown genre, so it is dropped and gets no songs.
    """
    normalized = valid.filter(~col("genre").eqNullSafe(scoring.ANY_GENRE)).fillna(
        {"genre": scoring.ANY_GENRE}
    )
    return _with_shared_id(
        assign_parties(normalized),
        ["party_id", *SETTING_COLUMNS, "discovery"],
        "group_id",
    )


def explode_group_members(requests: DataFrame) -> DataFrame:
    """Return one row per group and member, with the group's settings."""
    return requests.filter("playlist_id = group_id").select(
        *GROUP_SETTINGS, explode("members").alias("user_name")
    )


def explode_party_members(requests: DataFrame) -> DataFrame:
    """Return one row per party and member."""
    return requests.filter("playlist_id = party_id").select(
        "party_id", explode("members").alias("user_name")
    )


def fan_out_to_requests(
    songs: DataFrame, requests: DataFrame, join_key: str = "group_id"
) -> DataFrame:
    """Replicate song rows to every ``playlist_id`` that shares their ``join_key``."""
    return join_salted(
        requests.select("playlist_id", join_key), songs, [join_key], "song_id"
    ).drop(join_key)


def compute_group_preferences(
    members: DataFrame,
    preferences: DataFrame,
    eligible: DataFrame,
    scope_cols: Sequence[str],
) -> list[DataFrame]:
    """Compute each group's summed artist preferences in sparse form, as two DataFrames.

    The first has each group's ``baseline``, its preference for artists that no member played: the sum
    of the members' medians over the eligible songs matching on ``scope_cols``. The second has the
    ``lift`` over that baseline, possibly negative, for each artist played by at least one member.
    """
    member_keys = [*scope_cols, "user_name"]
    artist_keys = [*scope_cols, "artist_id"]
    played_artists = join_salted(
        members.select(*member_keys).distinct(), preferences, ["user_name"], "artist_id"
    )
    scores = join_aggregates(
        played_artists,
        eligible.groupBy(*artist_keys).agg(count("*").alias("songs")),
        artist_keys,
    )
    scores = materialize(
        scores.select(*member_keys, "artist_id", "user_pref_score", "songs")
    )

    median = (
        percentile("user_pref_score", 0.5, col("songs"))
        .cast(_EXACT_DECIMAL_TYPE)
        .alias("median")
    )
    member_medians = join_aggregates(
        members, scores.groupBy(*member_keys).agg(median), member_keys, "left"
    )
    baselines = member_medians.groupBy(*GROUP_SETTINGS).agg(
        expr("double(coalesce(sum(median), 0)) AS baseline")
    )
    lift = expr(
        f"double(sum(CAST(user_pref_score AS {_EXACT_DECIMAL_TYPE}) - median)) AS lift"
    )
    lifts = (
        join_salted(member_medians, scores, member_keys, "artist_id")
        .groupBy("group_id", "artist_id")
        .agg(lift)
    )
    return materialize_all(baselines, lifts)


def with_score(songs: DataFrame) -> DataFrame:
    """Compute each song's ``score`` from its time ``fit``, the group's ``baseline`` and any ``lift``."""
    mean_preference = (col("baseline") + coalesce("lift", lit(0.0))) / col(
        "member_count"
    )
    score = scoring.song_score(col("fit"), mean_preference).alias("score")
    return songs.select(
        "group_id", "party_id", "discovery", "song_id", "artist_id", score
    )


def _fit_bucket() -> Column:
    """Bucket ``fit`` so that values that can tie fall in the same or adjacent buckets."""
    return floor(col("fit") / _TIE_TOLERANCE)


def _requested_settings(eligible: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct requested settings for genres with eligible songs (at most six per genre)."""
    genres = broadcast(eligible.select("genre").distinct())
    return (
        members.join(genres, "genre", "left_semi").select(*SETTING_COLUMNS).distinct()
    )


def artist_cap_candidates(eligible: DataFrame, members: DataFrame) -> DataFrame:
    """Return the familiar songs that could rank within the per-artist cap for some group, per requested setting.

    All songs by an artist share a preference score, so ordering by time ``fit`` approximates every group's ranking.
    However, scores are rounded, so whether two close fits tie (with song id as the tiebreaker) depends on the
    preference. Pruning therefore only counts songs that rank higher for every group. Candidates retained beyond
    the cap are flagged as ``spare``.
    """
    salted = pools.with_genre_statistics(eligible).withColumn(
        "salt", expr(f"pmod(hash(song_id), {NUM_SALTS})")
    )
    familiar = pools.filter_familiar_songs(
        repartition_for_fanout(salted, "artist_id", "salt")
    )
    artist_keys = [*SETTING_COLUMNS, "artist_id"]
    cap = scoring.SONGS_PER_ARTIST
    requested = familiar.join(
        broadcast(_requested_settings(eligible, members)), SETTING_COLUMNS, "left_semi"
    )
    # Prune excess ties and low fit buckets within each salted partition before the shuffle,
    # so even an artist with many songs sends few rows to the final ranking task.
    pruned = top_n_per_group(requested, [*artist_keys, "salt", "fit"], ["song_id"], cap)
    bucket_rank = dense_rank().over(
        Window.partitionBy(*artist_keys, "salt").orderBy(_fit_bucket().desc())
    )
    top_buckets = pruned.withColumn("band_rank", bucket_rank).filter(
        f"band_rank <= {cap + 1}"
    )
    songs = repartition_for_fanout(
        top_buckets.select(*artist_keys, "song_id", "fit"), *artist_keys
    )

    artist_window = Window.partitionBy(*artist_keys)
    strictly_better_count = (
        f"count(*) OVER (PARTITION BY {', '.join(artist_keys)} ORDER BY fit DESC "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {_TIE_TOLERANCE}D PRECEDING)"
    )
    return (
        top_n_per_group(songs, [*artist_keys, "fit"], ["song_id"], cap, "among_equals")
        .select(
            *songs.columns,
            (
                row_number().over(artist_window.orderBy(desc("fit"), "song_id")) > cap
            ).alias("spare"),
            expr(f"{strictly_better_count} + among_equals AS best_rank"),
        )
        .filter(f"best_rank <= {cap}")
        .drop("best_rank")
    )


def _count_near_ties(candidates: DataFrame) -> DataFrame:
    """Count the songs with a higher fit that could still tie, per setting and fit. Zero counts are omitted."""
    fit_counts = (
        candidates.groupBy(*SETTING_COLUMNS, "fit")
        .count()
        .withColumn("band", _fit_bucket())
    )
    higher_fits = fit_counts.selectExpr(
        *SETTING_COLUMNS,
        "explode(array(band, band - 1)) AS band",
        "fit AS higher",
        "count AS songs",
    )
    near_ties = fit_counts.join(higher_fits, [*SETTING_COLUMNS, "band"]).filter(
        "higher > fit"
    )
    return near_ties.groupBy(*SETTING_COLUMNS, "fit").agg(
        F.sum("songs").alias("narrow_leads")
    )


def rank_by_setting(candidates: DataFrame) -> DataFrame:
    """Add the best possible ``position``, assuming equal preference, to materialized ``artist_cap_candidates``."""
    ranked, near_ties = run_concurrently(
        candidates.sparkSession,
        lambda: with_row_number(
            candidates,
            [*SETTING_COLUMNS, "spare"],
            [desc("fit"), "song_id"],
            "position",
        ),
        lambda: materialize(_count_near_ties(candidates)),
    )
    best_position = expr(
        "if(spare, 1, greatest(position - coalesce(narrow_leads, 0), 1))"
    )
    return (
        ranked.join(near_ties, [*SETTING_COLUMNS, "fit"], "left")
        .withColumn("position", best_position)
        .drop("narrow_leads")
    )


def shared_catalog_pools(
    members: DataFrame, eligible: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Build each group's pool using song ratios and listened flags computed across all listeners.

    This avoids cross joining groups with the catalog. Artists that no member played share the baseline,
    so the per-setting ranking already orders their songs. Those songs can only overtake a higher-ranked
    song if its artist has a negative lift. A group's candidates are therefore the songs of its played artists
    plus the top of the per-setting ranking, extended by one per-artist cap for each artist with a negative lift.
    """

    def build_rankings() -> tuple[DataFrame, DataFrame]:
        songs = materialize(artist_cap_candidates(eligible, members))
        return songs, rank_by_setting(songs)

    (cap_candidates, rankings), (baselines, lifts) = run_concurrently(
        members.sparkSession,
        build_rankings,
        lambda: compute_group_preferences(members, preferences, eligible, ["genre"]),
    )

    negative_lift_counts = lifts.groupBy("group_id").agg(
        count_if(col("lift") < 0).alias("lowered")
    )
    depth = scoring.POOL_SIZE + scoring.SONGS_PER_ARTIST * coalesce("lowered", lit(0))
    group_depths = (
        baselines.join(negative_lift_counts, "group_id", "left")
        .withColumn("depth", depth)
        .drop("lowered")
    )
    top_songs = join_top_rows(
        group_depths, rankings, SETTING_COLUMNS, scoring.POOL_SIZE, "group_id"
    )
    # Replicated rankings compress so well that Spark would sort them in too few tasks unless lifts is repartitioned.
    join_keys = [*GROUP_KEY, "artist_id"]
    unplayed_artist_songs = top_songs.join(
        repartition_for_fanout(lifts, *join_keys), join_keys, "left_anti"
    )

    played_artist_songs = join_replicated(
        join_aggregates(lifts, baselines, GROUP_KEY),
        cap_candidates,
        [*SETTING_COLUMNS, "artist_id"],
        "group_id",
    )
    candidates = with_score(
        played_artist_songs.unionByName(unplayed_artist_songs, allowMissingColumns=True)
    )
    # The per-artist cap can only be exceeded if some candidates are flagged as spare.
    return (
        pools.best_songs
        if cap_candidates.filter("spare").isEmpty()
        else pools.rank_pools
    )(candidates, GROUP_KEY)


def count_pool_hits(
    group_pools: DataFrame, group_members: DataFrame, later_plays: DataFrame
) -> DataFrame:
    """Count each group's pool songs that a member later played without skipping.

    Pools fan out to every member, so both the fan-out join and the play lookup use all shuffle partitions.
    Only hits and each pool's top song reach the aggregation; the latter keeps pools with no hits in the result.
    """
    play_keys = ["user_name", "song_id"]
    unskipped = (
        later_plays.filter("skipped IS NOT TRUE")
        .select(*play_keys)
        .distinct()
        .withColumn("hit", lit(True))
    )
    pools_with_size = group_pools.withColumn(
        "pool_songs", count("*").over(Window.partitionBy(*GROUP_KEY))
    )
    members = repartition_for_fanout(
        group_members.select(*GROUP_KEY, "user_name"), *GROUP_KEY
    ).hint("merge")
    songs = (
        repartition_for_fanout(pools_with_size.join(members, GROUP_KEY), *play_keys)
        .join(unskipped, play_keys, "left")
        .filter("hit OR pool_rank = 1")
    )

    hit_ranks = songs.selectExpr(
        *GROUP_KEY, "pool_songs", "if(hit, pool_rank, NULL) AS hit_rank"
    )
    counts = hit_ranks.groupBy(*GROUP_KEY, "pool_songs").agg(
        expr("count(DISTINCT hit_rank) AS hits"),
        expr("min(hit_rank) AS first_hit_rank"),
    )
    return counts.selectExpr(
        *GROUP_KEY,
        "pool_songs",
        "hits",
        "hits / pool_songs AS hit_rate",
        "first_hit_rank",
    )
