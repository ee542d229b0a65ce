"""A naive Bayes classifier that predicts a genre id from an artist's tag list in the ``genres`` column."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Feature hashing keeps the model size fixed regardless of the number of distinct tags.
NUM_HASH_FEATURES = 2**13


def fit(training_df: DataFrame) -> PipelineModel:
    """Fit on rows with ``genres`` and ``genre_id``, using complement naive Bayes to handle class imbalance."""
    label_indexer = StringIndexer(inputCol="genre_id", outputCol="label").fit(
        training_df
    )
    stages = [
        RegexTokenizer(
            inputCol="genres", outputCol="words", pattern=r"[\p{L}\p{N}&]+", gaps=False
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(modelType="complement", probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(training_df))


def predict(model: PipelineModel, artists: DataFrame) -> DataFrame:
    """Add ``predicted_genre_id``. Predictions depend only on the tags and are case-insensitive."""
    predicted = col("predicted").cast("bigint").alias("predicted_genre_id")
    return model.transform(artists).select(*artists.columns, predicted)
