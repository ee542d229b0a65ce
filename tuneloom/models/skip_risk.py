"""Predict skip probability as the overall skip rate plus per-song and per-listener offsets.

Each offset is a mean residual shrunk towards zero, so rare songs and new listeners fall back to the
overall rate. Training data are ``(user_name, song_id, plays, skips)`` counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from tuneloom.runtime import materialize

# Shrinkage strength: the play count at which a song or listener offset is half its observed mean residual.
SONG_PRIOR_PLAYS = 5
LISTENER_PRIOR_PLAYS = 10

DEFAULT_SKIP_RATE = 0.5


@dataclass(frozen=True)
class SkipModel:
    """A fitted skip model: the overall skip rate and the song and listener offset tables."""

    overall_rate: float
    song_offsets: DataFrame
    listener_offsets: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``skip_probability`` to rows with a ``user_name`` and a ``song_id``."""
        offsets = expr("coalesce(song_offset, 0) + coalesce(listener_offset, 0)")
        probability = least(greatest(self.overall_rate + offsets, lit(0.0)), lit(1.0))
        return (
            pairs.join(self.song_offsets, "song_id", "left")
            .join(self.listener_offsets, "user_name", "left")
            .select(*pairs.columns, probability.alias("skip_probability"))
        )


def fit(counts: DataFrame) -> SkipModel:
    """Fit the song offsets, then fit the listener offsets on the remaining residuals."""
    skips, plays = counts.agg(F.sum("skips"), F.sum("plays")).first()
    overall_rate = skips / plays if plays else DEFAULT_SKIP_RATE
    song_offset = F.sum(col("skips") - col("plays") * overall_rate) / (
        F.sum("plays") + SONG_PRIOR_PLAYS
    )
    songs = materialize(counts.groupBy("song_id").agg(song_offset.alias("song_offset")))

    residual = col("skips") - col("plays") * (overall_rate + col("song_offset"))
    listener_offset = F.sum(residual) / (F.sum("plays") + LISTENER_PRIOR_PLAYS)
    listeners = (
        counts.join(songs, "song_id")
        .groupBy("user_name")
        .agg(listener_offset.alias("listener_offset"))
    )
    return SkipModel(overall_rate, songs, materialize(listeners))


def mean_squared_errors(predictions: DataFrame, overall_rate: float) -> DataFrame:
    """Compute the mean squared error over test plays for the model and a constant ``overall_rate`` baseline."""

    def build_mse_sql(probability: str) -> str:
        squared_error = f"test_skips * pow(1 - {probability}, 2) + (test_plays - test_skips) * pow({probability}, 2)"
        return f"sum({squared_error}) / sum(test_plays)"

    return predictions.selectExpr(
        "sum(test_plays) AS test_plays",
        f"{build_mse_sql('skip_probability')} AS squared_error",
        f"{build_mse_sql(f'{overall_rate!r}D')} AS baseline_squared_error",
    )
