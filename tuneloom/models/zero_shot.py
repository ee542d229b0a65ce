"""Zero-shot genre scorers that require no labelled artists."""

import json
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, split

from tuneloom.functions.text import TAG_SEPARATORS, extract_primary_tag
from tuneloom.operators.genres import Scorer, TagModel, keyword_scorer
from tuneloom.operators.history import distinct_values
from tuneloom.operators.ranking import first_row_per_key
from tuneloom.operators.skew import join_aggregates
from tuneloom.runtime import materialize

# Sentence templates passed to the entailment model for each (tag, label) pair.
PREMISE = "{tag} is a music genre."
HYPOTHESIS = "This example is {label}."


def load_entailment_model(model_dir: str) -> TagModel:
    """Load a pretrained natural language inference model that selects each tag's label by entailment score.

    ``model_dir`` is a local directory on the executors, distributed with ``--archives`` for example. It must
    contain an ONNX export: ``model.onnx``, ``tokenizer.json`` and a ``config.json`` with ``label2id``.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    model_path = Path(model_dir)
    label_to_id = json.loads((model_path / "config.json").read_text())["label2id"]
    entailment_id = next(
        index
        for name, index in label_to_id.items()
        if name.lower().startswith("entail")
    )
    tokenizer = Tokenizer.from_file(str(model_path / "tokenizer.json"))
    tokenizer.no_truncation()
    if tokenizer.padding is None:
        tokenizer.enable_padding()
    session_options = onnxruntime.SessionOptions()
    session_options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        str(model_path / "model.onnx"), session_options
    )
    encoding_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def predict_labels(tags: list[str], labels: list[str]) -> list[str]:
        pairs = [
            (PREMISE.format(tag=tag), HYPOTHESIS.format(label=label))
            for tag in tags
            for label in labels
        ]
        encoded = tokenizer.encode_batch(pairs)
        input_feed = {
            spec.name: np.array(
                [getattr(pair, encoding_attrs[spec.name]) for pair in encoded],
                dtype=np.int64,
            )
            for spec in session.get_inputs()
        }
        logits = session.run(None, input_feed)[0]
        return [
            labels[index]
            for index in logits[:, entailment_id].reshape(len(tags), -1).argmax(axis=1)
        ]

    return predict_labels


def make_cooccurrence_scorer(tagged_artists: DataFrame) -> Scorer:
    """Create a scorer that assigns genres based on tag co-occurrence in the artists' ``genres`` lists.

    A tag that matches a genre keyword is assigned that genre. Any other tag gets the genre most often matched
    by the tags that follow it, so "desert jam" can map to rock without a keyword match.
    """

    def score(tags: DataFrame, genres: DataFrame) -> DataFrame:
        exploded_tags = tagged_artists.select(
            extract_primary_tag("genres").alias("first_tag"),
            explode(split("genres", f"[{TAG_SEPARATORS}]")).alias("part"),
        )
        cooccurrences = materialize(
            exploded_tags.groupBy(
                "first_tag", extract_primary_tag("part").alias("main_genre")
            ).count()
        )
        keyword_matches = keyword_scorer(
            distinct_values(cooccurrences, "main_genre"), genres
        )
        votes = (
            join_aggregates(cooccurrences, keyword_matches, "main_genre")
            .groupBy("first_tag", "genre_id", "genre_name")
            .agg(
                expr("bool_or(first_tag = main_genre) AS by_name"),
                F.sum("count").alias("votes"),
            )
        )
        top_genres = first_row_per_key(
            votes, ["first_tag"], [desc("by_name"), desc("votes"), "genre_id"]
        )
        return tags.join(
            top_genres.selectExpr("first_tag AS main_genre", "genre_id", "genre_name"),
            "main_genre",
        )

    return score
