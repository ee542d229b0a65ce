"""Jobs that enrich data from external services: artist tags and genres, and track metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tuneloom.functions.text import TAG_SEPARATORS, extract_primary_tag
from tuneloom.operators import answers, catalog, genres
from tuneloom.operators.history import distinct_values
from tuneloom.operators.skew import repartition_for_fanout
from tuneloom.plans.history import read_exported_plays
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources.csv_files import write_csv
from tuneloom.sources.warehouse import Warehouse


def load_genres_or_default(warehouse: Warehouse) -> DataFrame:
    """Read the ``genres`` table, falling back to the standard labels if it does not exist."""
    return (
        warehouse.read("genres")
        if warehouse.has("genres")
        else genres.standard_genres(warehouse.spark)
    )


def tag_artists(warehouse: Warehouse, artists: DataFrame | None = None) -> DataFrame:
    """Add ``genres`` to distinct ``artist`` names (the stored artists by default), and report failed lookups."""
    if artists is None:
        artists = distinct_values(warehouse.read("artists"), "artist_name", "artist")
    tagged = materialize(answers.artist_tags(artists, warehouse.read("tag_responses")))
    warehouse.report("failed_tag_lookups", answers.get_failed_keys(tagged, "artist"))
    return tagged.drop("status", "reason")


def _tag_outcomes(classified: DataFrame) -> DataFrame:
    tag_counts = (
        classified.filter("main_genre IS NOT NULL")
        .groupBy("main_genre", "genre_name", "error_message")
        .count()
    )
    return tag_counts.selectExpr(
        "main_genre",
        "count AS artist_count",
        "if(error_message IS NOT NULL, 'failed', if(genre_name IS NULL, 'no_label', 'labelled')) AS outcome",
        "genre_name AS predicted_genre",
        "error_message",
    )


def classify_and_report(
    warehouse: Warehouse,
    tagged: DataFrame,
    scorer: genres.Scorer,
    separators: str = TAG_SEPARATORS,
) -> DataFrame:
    """Classify tagged artists, and report tags that caused a scorer exception in ``failed_tags``."""
    classified = genres.classify(
        tagged, load_genres_or_default(warehouse), scorer, separators
    )
    if "error_message" not in classified.columns:
        warehouse.truncate("failed_tags")
        return classified.withColumn("error_message", lit(None).cast("string"))
    classified = materialize(classified)
    failed_tags = _tag_outcomes(classified).filter("outcome = 'failed'")
    warehouse.report(
        "failed_tags", failed_tags.select("main_genre", "artist_count", "error_message")
    )
    return classified


def _store_classified(warehouse: Warehouse, classified: DataFrame) -> DataFrame:
    columns = ["artist", "genres", "main_genre", "genre_name AS predicted_genre"]
    return warehouse.replace("classified_artists", classified.selectExpr(*columns))


def store_catalog_tracks(warehouse: Warehouse, track_ids: DataFrame) -> DataFrame:
    """Overwrite ``catalog_tracks`` with the given tracks that have a valid response, and report failed lookups."""
    tracks = materialize(
        answers.track_metadata(track_ids, warehouse.read("track_responses"))
    )
    valid_tracks = tracks.filter("reason IS NULL").select(*answers.TRACK_COLUMNS)
    stored_tracks, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("catalog_tracks", valid_tracks),
        lambda: warehouse.report(
            "failed_track_lookups", answers.get_failed_keys(tracks, "track_id")
        ),
    )
    return stored_tracks


def export_artist_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    chunk_size: int = 15,
) -> DataFrame:
    """Write the artists in id order as batches for lookups, to ``artist_chunks.csv/chunk_id=<n>``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    artists = warehouse.read("artists").select("artist_id", "artist_name")
    chunks = catalog.assign_chunks(artists, "artist_id", chunk_size)
    partitioned_chunks = repartition_for_fanout(
        chunks, "chunk_id"
    ).sortWithinPartitions("chunk_id", "row_in_chunk")
    write_csv(
        partitioned_chunks, warehouse.output_dir, "artist_chunks", split_by="chunk_id"
    )
    return chunks


def fetch_artist_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each distinct artist name with its tags as ``artist_tags``. A failed lookup yields no tags."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return warehouse.replace("artist_tags", tag_artists(warehouse))


def classify_artist_genres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    separators: str = TAG_SEPARATORS,
    scorer: genres.Scorer = genres.keyword_scorer,
) -> DataFrame:
    """Map each artist's first tag to a genre label, and store the result as ``classified_artists``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return _store_classified(
        warehouse,
        classify_and_report(warehouse, tag_artists(warehouse), scorer, separators),
    )


def report_classifier_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scorer: genres.Scorer = genres.ascii_keyword_scorer,
) -> DataFrame:
    """Report for each primary tag whether the scorer labelled it, found no label, or failed, and with what error.

    This distinguishes model failures from tags with no matching genre. Failures are stored in ``failed_tags``, and
    their artists stay in ``classified_artists`` without a prediction. Pass your own ``scorer``: the default simulates
    a faulty model by failing on every non-ASCII tag.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    classified = classify_and_report(warehouse, tag_artists(warehouse), scorer)
    _store_classified(warehouse, classified)
    return _tag_outcomes(classified)


def main_tag_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    separator_settings: Sequence[str] = (TAG_SEPARATORS, ","),
) -> DataFrame:
    """Count artists per primary tag for each separator setting, to estimate the classifier's workload."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    artist_names = distinct_values(warehouse.read("artists"), "artist_name", "artist")
    primary_tag_structs = [
        struct(
            lit(separators).alias("separators"),
            extract_primary_tag("genres", separators).alias("main_genre"),
        )
        for separators in separator_settings
    ]
    return (
        answers.artist_tags(artist_names, warehouse.read("tag_responses"))
        .select(inline(array(*primary_tag_structs)))
        .dropna()
        .groupBy("separators", "main_genre")
        .agg(count("*").alias("artist_count"))
    )


def fetch_track_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Store the catalog metadata of every played song as ``catalog_tracks``, dropping failed lookups."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    track_ids = distinct_values(
        read_exported_plays(warehouse, export_dir), "song_id", "track_id"
    )
    return store_catalog_tracks(warehouse, track_ids)
