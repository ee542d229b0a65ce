"""Streaming jobs for plays, delivered as Parquet files with the ``listening_records`` schema.

These streams have no watermark, because plays can arrive weeks late and must all be counted. Only plays from
erased listeners are excluded.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tuneloom import schemas
from tuneloom.functions.times import utc_week
from tuneloom.operators import audience, features, history
from tuneloom.runtime import materialize
from tuneloom.sources.erased import exclude_erased_listeners
from tuneloom.sources.key_index import KeyIndex
from tuneloom.sources.warehouse import Warehouse
from tuneloom.streaming.landing import Landing


def _read_play_stream(warehouse: Warehouse, landing: Landing) -> DataFrame:
    return exclude_erased_listeners(
        warehouse,
        landing.read(warehouse.spark, schemas.TABLE_SCHEMAS["listening_records"]),
    )


def _upsert_batch(
    warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int
) -> None:
    warehouse.append(table, rows.withColumn("batch_id", lit(batch_id).cast("bigint")))


def _merge_running_totals(
    warehouse: Warehouse, table: str, counts: DataFrame, lookup_col: str, batch_id: int
) -> DataFrame:
    """Return updated running totals for all rows that share a ``lookup_col`` value with the batch's ``counts``.

    On replay, rows already written by this batch keep their stored totals to avoid double counting.
    """
    if not warehouse.has(table):
        return counts
    counts = materialize(counts)
    key_cols, version_col = schemas.UPSERT_KEYS[table]
    stored_totals = KeyIndex(
        warehouse, table, [lookup_col, *counts.drop(lookup_col).columns, version_col]
    ).matching(counts)
    agg_exprs = [
        expr(
            f"coalesce(max({column}) FILTER (WHERE batch_id = {batch_id}), sum({column})) AS {column}"
        )
        for column in counts.columns
        if column not in key_cols
    ]
    return (
        counts.unionByName(stored_totals, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )


def stream_distinct_plays(
    spark: SparkSession, data_dir: str | None, output_dir: str, landing: Landing
) -> DataFrame:
    """Append each play to ``distinct_plays`` once, no matter how late its duplicates arrive.

    Deduplicates against the table itself, since streaming state would store a second copy of every play.
    Except in the last few appends, each batch reads only the partitions for days on which it has plays.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        if warehouse.has("distinct_plays"):
            plays = history.filter_new_plays(
                plays, warehouse.read_near("distinct_plays", plays)
            )
        distinct_plays = history.deduplicate_plays(plays)
        warehouse.append(
            "distinct_plays",
            distinct_plays.sortWithinPartitions("played_at"),
            ("stream", batch_id),
        )

    landing.run(
        warehouse,
        "distinct_plays",
        _read_play_stream(warehouse, landing),
        process_batch,
    )
    return warehouse.read_or_empty("distinct_plays")


def stream_song_ratios(
    spark: SparkSession, data_dir: str | None, output_dir: str, landing: Landing
) -> DataFrame:
    """Maintain each song's skip rate and time-of-day shares in ``song_ratios``.

    Streaming state holds one row of counts per song, and each batch upserts only the songs it updated.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    ratios = (
        _read_play_stream(warehouse, landing)
        .groupBy("song_id")
        .agg(*features.play_counts(), F.max("played_at").alias("last_played_at"))
        .select("song_id", "plays", *features.ratio_columns(), "last_played_at")
    )
    landing.run(
        warehouse,
        "song_ratios",
        ratios,
        partial(_upsert_batch, warehouse, "song_ratios"),
    )
    return warehouse.read_or_empty("song_ratios").drop("batch_id")


def stream_listener_preferences(
    spark: SparkSession, data_dir: str | None, output_dir: str, landing: Landing
) -> DataFrame:
    """Maintain each listener's scaled preference score per artist in ``listener_preferences``.

    One play can change all of a listener's scores, so each batch rewrites all rows for the listeners it contains,
    and no others.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = "listener_preferences"

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        songs = KeyIndex(
            warehouse, "songs", ["song_id", "artist_id"], user=table
        ).matching(plays)
        counts = features.listener_artist_counts(
            features.listener_song_counts(plays), songs
        )
        totals = materialize(
            _merge_running_totals(warehouse, table, counts, "user_name", batch_id)
        )
        _upsert_batch(warehouse, table, features.with_preference(totals), batch_id)

    landing.run(warehouse, table, _read_play_stream(warehouse, landing), process_batch)
    return (
        warehouse.read_or_empty(table)
        .filter("in_catalog")
        .select(*features.PREFERENCE_COLUMNS)
    )


def stream_weekly_genre_plays(
    spark: SparkSession, data_dir: str | None, output_dir: str, landing: Landing
) -> DataFrame:
    """Maintain play and skip counts by week, time of day and genre in ``weekly_genre_plays``.

    Late-arriving plays update the week of their event time. Plays with a null ``played_at`` are excluded.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = "weekly_genre_plays"
    timestamped_plays = _read_play_stream(warehouse, landing).filter(
        "played_at IS NOT NULL"
    )

    def process_batch(plays: DataFrame, batch_id: int) -> None:
        songs = materialize(
            KeyIndex(warehouse, "songs", ["song_id", "artist_id"], user=table).matching(
                plays
            )
        )
        artists = KeyIndex(
            warehouse, "artists", ["artist_id", "genre_id"], user=table
        ).matching(songs)
        counts = audience.genre_plays(
            plays, songs, artists, warehouse.read("genres"), key="week_start"
        )
        _upsert_batch(
            warehouse,
            table,
            _merge_running_totals(warehouse, table, counts, "week_start", batch_id),
            batch_id,
        )

    landing.run(
        warehouse,
        table,
        timestamped_plays.withColumn("week_start", utc_week("played_at")),
        process_batch,
    )
    return warehouse.read_or_empty(table).drop("batch_id")
