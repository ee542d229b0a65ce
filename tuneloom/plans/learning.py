"""Model training and inference jobs. Jobs with a holdout set write and log both model and baseline metrics."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, mode, when

from tuneloom.functions.scoring import DEFAULT_SEED
from tuneloom.functions.times import played_before
from tuneloom.models import (
    artist_scenes,
    skip_risk,
    tag_genres,
    taste_clusters,
    zero_shot,
)
from tuneloom.operators import features, genres
from tuneloom.plans.enrichment import classify_and_report, tag_artists
from tuneloom.plans.features import songs_with_genres
from tuneloom.plans.requests import HOLDOUT_START
from tuneloom.runtime import materialize, run_concurrently
from tuneloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _report_scores(warehouse: Warehouse, table: str, metrics: DataFrame) -> None:
    log.info("%s: %s", table, warehouse.replace(table, metrics).first().asDict())


def classify_tags_zero_shot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a genre for each distinct main tag by zero-shot classification and assign it to the tag's artists.

    ``model_dir`` points to a pretrained entailment model; none ships with this library. If omitted, tags
    are classified by co-occurrence. The ``method`` column records which approach was used.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tagged_artists = tag_artists(warehouse)
    if model_dir is None:
        log.warning(
            "No pretrained model given; classifying tags by the tags they appear with."
        )
        method = "tag_context"
        scorer = zero_shot.make_cooccurrence_scorer(tagged_artists)
    else:
        method = "entailment"
        scorer = genres.make_model_scorer(
            partial(zero_shot.load_entailment_model, model_dir)
        )
    classified = classify_and_report(warehouse, tagged_artists, scorer).withColumn(
        "method", lit(method)
    )
    columns = ["artist", "main_genre", "genre_name AS predicted_genre", "method"]
    return warehouse.replace("zero_shot_genres", classified.selectExpr(*columns))


def learn_artist_genres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_one_in: int = 5,
) -> DataFrame:
    """Train a genre classifier on the tags of labelled artists and predict a genre for every tagged artist.

    Labelled artists whose ID is divisible by ``test_one_in`` are held out to compute ``genre_model_scores``.
    The model is saved as a Spark ML pipeline in ``<output_dir>/genre_model``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    data_split = (
        when(col("genre_name").isNull(), "unlabelled")
        .when(col("artist_id") % test_one_in == 0, "test")
        .otherwise("train")
    )
    artists = materialize(
        warehouse.read("artists")
        .join(
            tag_artists(warehouse).filter("genres <> ''"),
            col("artist_name") == col("artist"),
        )
        .join(warehouse.read("genres"), "genre_id", "left")
        .select("artist_id", "genres", "genre_id", data_split.alias("data_split"))
    )
    train_set = artists.filter("data_split = 'train'")
    majority_genre_id = train_set.agg(mode("genre_id", deterministic=True)).first()[0]
    if majority_genre_id is None:
        predictions = artists.withColumn("predicted_genre_id", lit(None).cast("bigint"))
    else:
        model = tag_genres.fit(train_set)
        predictions, _ = run_concurrently(
            spark,
            lambda: materialize(tag_genres.predict(model, artists)),
            lambda: model.write()
            .overwrite()
            .save(f"{warehouse.output_dir}/genre_model"),
        )
    metrics = predictions.filter("data_split = 'test'").agg(
        count("*").alias("test_artists"),
        avg((col("genre_id") == col("predicted_genre_id")).cast("int")).alias(
            "accuracy"
        ),
        avg((col("genre_id") == majority_genre_id).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    _report_scores(warehouse, "genre_model_scores", metrics)
    return predictions.select("artist_id", "data_split", "predicted_genre_id")


def learn_unheard_artists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = HOLDOUT_START,
    size: int = 10,
) -> DataFrame:
    """Recommend unplayed artists to each listener using a model trained on plays before ``cutoff``.

    Later plays are held out for ``artist_model_scores``, which compares the model with a popularity baseline.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    plays = warehouse.read("listening_records")
    songs = warehouse.read("songs")
    train_set = materialize(
        features.artist_profiles(plays.filter(played_before(cutoff)), songs)
    )
    model, popular = run_concurrently(
        spark,
        lambda: warehouse.replace("artist_scenes", artist_scenes.fit(train_set)),
        lambda: materialize(artist_scenes.most_popular_unplayed(train_set, size)),
    )
    suggested = warehouse.replace(
        "suggested_artists",
        artist_scenes.recommend_artists(model, train_set, popular, size),
    )
    test_set = features.artist_profiles(plays.filter(~played_before(cutoff)), songs)
    _report_scores(
        warehouse,
        "artist_model_scores",
        artist_scenes.compute_hit_rates(suggested, popular, train_set, test_set),
    )
    return suggested


def learn_skip_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = HOLDOUT_START,
) -> DataFrame:
    """Train a skip-risk model on plays before ``cutoff`` and predict skip risk for the remaining plays.

    Plays with a null timestamp or skip flag are excluded. Error metrics are written to ``skip_model_scores``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    counts = materialize(
        warehouse.read("listening_records")
        .dropna(subset=["played_at", "skipped"])
        .groupBy("user_name", "song_id", played_before(cutoff).alias("is_training"))
        .agg(count("*").alias("plays"), count_if("skipped").alias("skips"))
    )
    model = skip_risk.fit(counts.filter("is_training"))
    test_set = counts.filter("NOT is_training").selectExpr(
        "user_name", "song_id", "plays AS test_plays", "skips AS test_skips"
    )
    predictions = warehouse.replace("skip_risks", model.predict(test_set))
    _report_scores(
        warehouse,
        "skip_model_scores",
        skip_risk.mean_squared_errors(predictions, model.overall_rate),
    )
    return predictions


def cluster_listeners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster listeners by genre distribution and write the centroids to ``taste_clusters``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    genre_index = taste_clusters.index_genres(warehouse.read("genres"))
    songs = songs_with_genres(warehouse).filter("genre_name IS NOT NULL")
    genre_counts = features.listener_song_counts(
        warehouse.read("listening_records")
    ).join(songs, "song_id")
    profiles = materialize(
        taste_clusters.build_genre_profiles(genre_counts, genre_index)
    )
    clustered = taste_clusters.assign_clusters(profiles, clusters, seed)
    warehouse.replace(
        "taste_clusters", taste_clusters.mean_profiles(clustered, genre_index)
    )
    return clustered.drop("profile")
