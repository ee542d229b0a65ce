"""Incrementally maintain a group's play counts by song and member.

The latest load time in the counts is the high watermark, and their sum is the number of plays processed. Counts and
progress are therefore stored in a single write, so an interrupted run never causes double counting.

Late-arriving plays can have a load time that was already processed. They are detected from the table's row count,
which is available from Parquet metadata. The latest load is aggregated separately, so late rows in that load only
require rereading it. Only late rows in an older load trigger a full recompute.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tuneloom.functions.times import Dayparts
from tuneloom.operators import features

log = logging.getLogger(__name__)


def _latest_load_time(df: DataFrame) -> Column:
    [micros] = df.agg(unix_micros(F.max("loaded_at"))).first()
    return timestamp_micros(lit(micros).cast("bigint"))


def _aggregate_play_counts(
    plays: DataFrame, listeners: Sequence[str], dayparts: Dayparts, watermark: Column
) -> DataFrame:
    is_latest_load = (col("loaded_at") == watermark).alias("in_newest")
    by_song = plays.groupBy(
        "song_id", features.member_or_null(listeners), is_latest_load
    )
    return by_song.agg(
        *features.play_counts(dayparts), F.max("loaded_at").alias("loaded_at")
    ).drop("in_newest")


def _settings_columns(
    listeners: Sequence[str], dayparts: Dayparts
) -> dict[str, Column]:
    return {"listeners": lit(sorted(listeners)), "dayparts": lit(dayparts.to_json())}


def build_initial_counts(
    plays: DataFrame, listeners: Sequence[str], dayparts: Dayparts
) -> DataFrame:
    """Build the initial counts with ``new_plays`` at zero, recording the ``listeners`` and ``dayparts`` used."""
    counts = _aggregate_play_counts(
        plays, listeners, dayparts, _latest_load_time(plays)
    )
    return counts.withColumns(
        {"new_plays": lit(0).cast("bigint"), **_settings_columns(listeners, dayparts)}
    )


def _uncounted_load_filter(
    previous_counts: DataFrame,
    plays: DataFrame,
    watermark: Column,
    processed_count: int,
) -> Column:
    """Return a filter for the loads to process, given ``processed_count`` plays counted up to ``watermark``."""
    loaded_at = col("loaded_at")
    total_count = plays.count()
    if total_count - plays.filter(loaded_at > watermark).count() <= processed_count:
        return loaded_at > watermark
    [count_before_watermark] = (
        previous_counts.filter(loaded_at < watermark).agg(F.sum("plays")).first()
    )
    if total_count - plays.filter(loaded_at >= watermark).count() <= (
        count_before_watermark or 0
    ):
        return loaded_at >= watermark
    log.warning(
        "Plays have landed under an old load time, so all plays are counted anew."
    )
    return lit(True)


def add_new_loads(
    previous_counts: DataFrame,
    plays: DataFrame,
    is_due: Column,
    listeners: Sequence[str],
    dayparts: Dayparts,
) -> DataFrame:
    """Merge unprocessed plays matching ``is_due`` into ``previous_counts``. The scan skips fully counted loads."""
    settings = _settings_columns(listeners, dayparts)
    loaded_at = col("loaded_at")
    settings_changed = (
        bool_or(~col(name).eqNullSafe(value)) for name, value in settings.items()
    )
    progress = previous_counts.agg(
        unix_micros(F.max(loaded_at)), F.sum("plays"), *settings_changed
    )
    watermark_micros, processed_count, listeners_changed, dayparts_changed = (
        progress.first()
    )
    if listeners_changed:
        raise ValueError(
            "The stored play counts belong to another group; use another output folder."
        )

    watermark = timestamp_micros(lit(watermark_micros).cast("bigint"))
    load_filter = (
        lit(True)
        if not processed_count or dayparts_changed
        else _uncounted_load_filter(previous_counts, plays, watermark, processed_count)
    )
    pending_plays = plays.filter(load_filter & (is_due | (loaded_at <= watermark)))
    new_watermark = greatest(_latest_load_time(pending_plays), watermark)

    new_counts = _aggregate_play_counts(
        pending_plays, listeners, dayparts, new_watermark
    ).withColumn("new_plays", col("plays"))
    resets = {name: lit(0) for name in ["plays", *features.RATIOS.values()]}
    resets["new_plays"] = col("new_plays") - col("plays")
    adjusted_counts = previous_counts.withColumns(
        {
            name: when(load_filter, value).otherwise(col(name))
            for name, value in resets.items()
        }
    )
    return (
        new_counts.unionByName(adjusted_counts.drop(*settings))
        .groupBy(
            "song_id", "user_name", (loaded_at == new_watermark).alias("in_newest")
        )
        .agg(
            *features.sum_play_counts(),
            F.max(loaded_at).alias("loaded_at"),
            F.sum("new_plays").alias("new_plays")
        )
        .drop("in_newest")
        .withColumns(settings)
    )
