"""Mapping free-form artist tags to genre labels."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    regexp_substr,
    struct,
)

from tuneloom.functions.text import TAG_SEPARATORS, extract_primary_tag
from tuneloom.operators.history import distinct_values
from tuneloom.operators.skew import join_aggregates, repartition_for_fanout
from tuneloom.runtime import materialize

# Takes distinct ``main_genre`` tags and the genres table, and returns at most one ``(main_genre, genre_id,
# genre_name)`` row per tag. A scorer that can fail adds ``error_message``.
Scorer = Callable[[DataFrame, DataFrame], DataFrame]

# Takes a batch of tags and the candidate labels, and predicts one label, or None, for each tag.
TagModel = Callable[[list[str], list[str]], list[str | None]]

# The genre labels that playlists can request, ordered by id.
STANDARD_LABELS = [
    "pop",
    "rock",
    "rap",
    "country",
    "indie",
    "folk",
    "metal",
    "jazz",
    "r&b",
    "electronic",
    "hip hop",
    "punk",
    "classical",
    "alternative",
]

MAX_LABELS = 10_000
TAGS_PER_BATCH = 32

_TOKEN = r"[a-z0-9]+|[^a-z0-9]"


def standard_genres(spark: SparkSession) -> DataFrame:
    """Build a genres table from the standard labels, using each label as its only keyword."""
    labels = spark.tvf.posexplode(lit(STANDARD_LABELS))
    return labels.selectExpr(
        "bigint(pos + 1) AS genre_id", "col AS genre_name", "array(col) AS keywords"
    )


def keyword_scorer(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Assign each tag the genre of its earliest whole-word keyword match, breaking ties by longest keyword.

    A keyword can only match a tag that contains its first token, so that token serves as an equi-join key.
    """
    escaped = regexp_replace("keyword", r"\p{Punct}", r"\\$0")
    keywords = genres.select(
        "genre_id", "genre_name", explode("keywords").alias("keyword")
    ).withColumns(
        {
            "token": regexp_substr("keyword", lit(_TOKEN)),
            "pattern": concat(lit("(?<![a-z0-9])"), escaped, lit("(?![a-z0-9])")),
        }
    )
    tokens = array_distinct(regexp_extract_all("main_genre", lit(_TOKEN), 0))
    matches = (
        tags.withColumn("token", explode(tokens))
        .join(keywords, "token")
        .withColumn("start", regexp_instr("main_genre", col("pattern")))
        .filter("start > 0")
    )
    best_match = F.min(
        struct("start", -length("keyword"), "genre_id", "genre_name")
    ).alias("best")
    return (
        matches.groupBy("main_genre")
        .agg(best_match)
        .select("main_genre", "best.genre_id", "best.genre_name")
    )


def _label_names(genres: DataFrame, max_labels: int) -> list[str]:
    """Collect the distinct genre names in id order. Their number is limited because every task receives them all."""
    rows = (
        genres.select("genre_id", "genre_name").orderBy("genre_id").take(max_labels + 1)
    )
    if len(rows) > max_labels:
        raise ValueError(
            f"There are more genres than max_labels, which is {max_labels}."
        )
    return list(dict.fromkeys(row.genre_name for row in rows))


def make_model_scorer(
    load_model: Callable[[], TagModel],
    batch_size: int = TAGS_PER_BATCH,
    max_labels: int = MAX_LABELS,
) -> Scorer:
    """Create a scorer that loads a Python model once per task and runs batch inference on tags.

    A failed batch is retried one tag at a time, so an error affects only the tag that causes it.
    All genre names are sent to every task, and exceeding ``max_labels`` raises ``ValueError``.
    """

    def score(tags: DataFrame, genres: DataFrame) -> DataFrame:
        labels = _label_names(genres, max_labels)
        columns = ["main_genre", "genre_name", "error_message"]

        def predict_batch(
            model: TagModel, batch: list[str]
        ) -> Iterator[pa.RecordBatch]:
            try:
                column_values = batch, model(batch, labels), [None] * len(batch)
                yield pa.record_batch(
                    [pa.array(values, pa.string()) for values in column_values], columns
                )
            except Exception as error:
                if len(batch) == 1:
                    yield pa.record_batch(
                        [batch, pa.nulls(1, pa.string()), [str(error)]], columns
                    )
                else:
                    yield from (
                        result
                        for tag in batch
                        for result in predict_batch(model, [tag])
                    )

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = load_model()
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    yield from predict_batch(
                        model,
                        batch["main_genre"][start : start + batch_size].to_pylist(),
                    )

        predictions = repartition_for_fanout(tags, "main_genre").mapInArrow(
            predict, ", ".join(f"{name} STRING" for name in columns)
        )
        genre_ids = genres.groupBy("genre_name").agg(
            F.min("genre_id").alias("genre_id")
        )
        return join_aggregates(
            materialize(predictions), genre_ids, "genre_name", "left"
        ).selectExpr(
            "main_genre",
            "genre_id",
            "if(genre_id IS NULL, NULL, genre_name) AS genre_name",
            "error_message",
        )

    return score


def ascii_keyword_scorer(tags: DataFrame, genres: DataFrame) -> DataFrame:
    """Simulate a faulty model by running the keyword scorer after an encoder that raises on non-ASCII tags."""

    def encode(batch: list[str], labels: list[str]) -> list[None]:
        for character in "".join(batch):
            if not character.isascii():
                raise ValueError(f"cannot encode {character}")
        return [None] * len(batch)

    encoded = make_model_scorer(lambda: encode)(tags, genres.limit(0))
    scored = keyword_scorer(
        encoded.filter("error_message IS NULL").select("main_genre"), genres
    )
    return scored.unionByName(
        encoded.filter("error_message IS NOT NULL"), allowMissingColumns=True
    )


def classify(
    df: DataFrame,
    genres: DataFrame,
    scorer: Scorer = keyword_scorer,
    separators: str = TAG_SEPARATORS,
) -> DataFrame:
    """Add ``main_genre``, ``genre_id`` and ``genre_name`` to rows with a ``genres`` tag list.

    Each distinct primary tag is scored once, regardless of how many artists share it.
    """
    tagged = df.withColumn("main_genre", extract_primary_tag("genres", separators))
    return join_aggregates(
        tagged,
        scorer(distinct_values(tagged, "main_genre"), genres),
        "main_genre",
        "left",
    )


def artist_genres(artists: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each artist's ``genre_id`` and ``genre_name``. The name is null if the id is null or unmatched."""
    return artists.join(genres, "genre_id", "left").select(
        "artist_id", "genre_id", "genre_name"
    )


def with_genre(df: DataFrame, artists: DataFrame, genres: DataFrame) -> DataFrame:
    """Add ``genre_id`` and ``genre_name`` by ``artist_id``, keeping unmatched rows."""
    return df.join(artist_genres(artists, genres), "artist_id", "left")
