"""Column expressions for the recommender's song eligibility, scoring, ranking and sampling rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, md5, unhex, when

from tuneloom.functions.times import TIMES_OF_DAY

# Songs with a skip ratio at or above this threshold are never recommended as familiar.
SKIP_RATIO_THRESHOLD = 0.5

# Score weights for the selected time of day, each other time of day, and the group's mean preference score.
CHOSEN_TIME_WEIGHT = 0.3
OTHER_TIME_WEIGHT = 0.05
TASTE_WEIGHT = 0.6

# Size limits for each stage of playlist generation.
SONGS_PER_ARTIST = 15
POOL_SIZE = 100
CANDIDATE_LIMIT = 1000
PLAYLIST_SIZE = 30
DISCOVERY_SIZE = 10

# Scores are compared at this many decimal places so that floating-point noise does not affect ranking.
SCORE_DECIMALS = 9

DEFAULT_SEED = 42

# Wildcard in the genre column, meaning "no genre filter".
ANY_GENRE = "*"


def is_eligible() -> Column:
    """Return whether a song has been played and its skip ratio is below the threshold."""
    return col("skipped_ratio") < SKIP_RATIO_THRESHOLD


def is_underground() -> Column:
    """Return whether a song's popularity is below the ``mean_popularity`` of its candidate set."""
    return col("popularity") < col("mean_popularity")


def time_fit(time_of_day: Column) -> Column:
    """Compute the score component that rewards plays at ``time_of_day``. The three play ratios sum to 1."""
    play_ratio = coalesce(
        *(
            when(time_of_day == daypart, col(f"{daypart}_ratio"))
            for daypart in TIMES_OF_DAY
        )
    )
    return CHOSEN_TIME_WEIGHT * play_ratio + OTHER_TIME_WEIGHT * (1 - play_ratio)


def song_score(time_score: Column, mean_preference: Column) -> Column:
    """Score a song from 0 to 1 using its time-of-day score and the members' mean preference for its artist."""
    return time_score + TASTE_WEIGHT * mean_preference


def score_sort_order() -> list[Column]:
    """Return the sort keys for a candidate pool: ``score`` descending, with ties broken by song id."""
    return [F.round("score", SCORE_DECIMALS).desc(), col("song_id")]


def lot(stage: str, seed: int) -> Column:
    """Return a song's deterministic sampling key, salted by ``stage``. The smallest keys are selected."""
    return unhex(md5(concat(lit(f"{seed}:{stage}:"), "song_id")))
