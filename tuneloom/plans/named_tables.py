"""Job that publishes tables to a Spark catalog namespace so other jobs and SQL queries can read them by name."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tuneloom.functions.times import STANDARD_DAYPARTS, utc_instant
from tuneloom.operators import features
from tuneloom.plans.features import DEFAULT_GROUP
from tuneloom.plans.recommend import generate_playlist
from tuneloom.plans.releases import load_new_releases
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources import names
from tuneloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SECOND_LOAD_FROM = "2025-05-01"

# Per-song summary that references the six tables only by their qualified names.
SONG_OVERVIEW_SQL = """
SELECT song_id, s.song_name, a.artist_name, g.genre_name, coalesce(p.plays, 0) AS plays, f.skipped_ratio, {scores},
       r.song_id IS NOT NULL AS recommended
FROM {namespace}.songs s
LEFT JOIN (SELECT song_id, count(*) AS plays FROM {namespace}.listening_records GROUP BY song_id) p USING (song_id)
LEFT JOIN {namespace}.recommendation_features f USING (song_id)
LEFT JOIN {namespace}.final_recommendations r USING (song_id)
LEFT JOIN {namespace}.artists a ON a.artist_id = s.artist_id
LEFT JOIN {namespace}.genres g ON g.genre_id = a.genre_id
"""


def _recommend_by_name(
    warehouse: Warehouse, namespace: str, listeners: Sequence[str]
) -> DataFrame:
    """Rebuild the features and playlist from the registered tables and return the song overview."""
    spark = warehouse.spark
    prefix = names.quote_identifier(namespace)
    plays, *dimensions = (
        spark.table(f"{prefix}.{name}")
        for name in ["listening_records", "songs", "artists", "genres"]
    )
    counts = materialize(
        features.group_play_counts(plays, listeners, STANDARD_DAYPARTS)
    )
    warehouse.replace(
        "recommendation_features",
        features.build_feature_table(counts, *dimensions, listeners),
    )
    playlist = generate_playlist(
        spark.table(f"{prefix}.recommendation_features"), listeners
    )
    warehouse.replace("final_recommendations", playlist)
    score_columns = ", ".join(
        f"f.{names.quote_identifier(f'{listener}_score')}" for listener in listeners
    )
    return materialize(
        spark.sql(SONG_OVERVIEW_SQL.format(namespace=prefix, scores=score_columns))
    )


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    into_namespace: str | None = None,
    second_load_from: str = SECOND_LOAD_FROM,
    listeners: Sequence[str] = DEFAULT_GROUP,
) -> DataFrame:
    """Publish the input song catalog and plays as tables in a namespace, along with features and a playlist.

    The initial load creates or replaces ``songs``, ``artists``, ``genres`` and ``listening_records`` (plays loaded
    before ``second_load_from``). An incremental load then appends the remaining plays and the week's new releases.
    Both finish by overwriting ``recommendation_features`` and ``final_recommendations``. The tables are stored in the
    output directory, and later jobs keep their Spark catalog entries in sync. ``into_namespace`` defaults to the
    directory's existing namespace, or a generated one if it has none.

    Returns a snapshot of the song overview after each load, identified by ``load_number``.
    """
    features.validate_group(listeners)
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, output_dir=output_dir)
    namespace = into_namespace or min(
        names.list_namespaces(warehouse), default=f"tuneloom_{uuid.uuid4().hex}"
    )
    names.register_tables(warehouse, namespace)
    log.info("Publishing %s as the namespace %s", warehouse.output_dir, namespace)
    plays = source.read("listening_records")
    is_before_cutoff = col("loaded_at") < utc_instant(second_load_from)

    run_concurrently(
        spark,
        lambda: warehouse.replace("songs", source.read("songs")),
        lambda: warehouse.replace("artists", source.read("artists")),
        lambda: warehouse.replace("genres", source.read("genres")),
        lambda: warehouse.replace("listening_records", plays.filter(is_before_cutoff)),
    )
    first_snapshot = _recommend_by_name(warehouse, namespace, listeners)
    run_concurrently(
        spark,
        lambda: warehouse.append(
            "listening_records", plays.filter(~is_before_cutoff.eqNullSafe(True))
        ),
        lambda: load_new_releases(
            spark, data_dir, warehouse.output_dir, fail_on_empty=False
        ),
    )
    second_snapshot = _recommend_by_name(warehouse, namespace, listeners)
    return first_snapshot.selectExpr("1 AS load_number", "*").union(
        second_snapshot.selectExpr("2 AS load_number", "*")
    )
