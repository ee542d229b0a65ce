import json

import numpy as np
import pytest

from tests.support import response, rows, sql_rows, make_tags_body
from tuneloom.plans import enrichment, learning

GENRES = [(1, "rock", ["rock"]), (2, "jazz", ["jazz"])]

# Synthetic embeddings for the toy model: a text pair's entailment score increases as its word vectors align.
WORD_VECTORS = {
    "[UNK]": (0, 0),
    "rock": (1, 0),
    "grunge": (1, 0),
    "jazz": (0, 1),
    "bebop": (0, 1),
}

ONNX_FLOAT, ONNX_INT64 = 1, 7


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf_message(*fields):
    """Encode ``(field number, value)`` pairs as a protocol buffer, the format of ONNX files."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_toy_onnx_model():
    def make_node(op_type, inputs, output):
        return 1, encode_protobuf_message(
            *((1, name) for name in inputs), (2, output), (4, op_type)
        )

    def make_initializer(name, array, dtype):
        return 5, encode_protobuf_message(
            *((1, dim) for dim in array.shape),
            (2, dtype),
            (8, name),
            (9, array.tobytes())
        )

    def make_value_info(name, dtype):
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, dtype))))),
        )

    graph = encode_protobuf_message(
        make_node("Gather", ["vectors", "input_ids"], "words"),
        make_node("ReduceSum", ["words", "word_axis"], "sentence"),
        make_node("Flatten", ["sentence"], "flat"),
        make_node("Mul", ["flat", "flat"], "squares"),
        make_node("MatMul", ["squares", "head"], "logits"),
        (2, "toy"),
        make_initializer(
            "vectors", np.array(list(WORD_VECTORS.values()), "<f4"), ONNX_FLOAT
        ),
        make_initializer("word_axis", np.array([1], "<i8"), ONNX_INT64),
        make_initializer("head", np.array([[-1, 1], [-1, 1]], "<f4"), ONNX_FLOAT),
        (11, make_value_info("input_ids", ONNX_INT64)),
        (12, make_value_info("logits", ONNX_FLOAT)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


@pytest.fixture
def model_dir(tmp_path):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {word: index for index, word in enumerate(WORD_VECTORS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text(
        json.dumps({"label2id": {"CONTRADICTION": 0, "ENTAILMENT": 1}})
    )
    (tmp_path / "model.onnx").write_bytes(build_toy_onnx_model())
    return str(tmp_path)


def classify(workspace, tags_by_artist, **options):
    workspace.given(
        genres=GENRES,
        artists=list(enumerate(tags_by_artist)),
        tag_responses=[
            response(i, name, make_tags_body(*tags_by_artist[name]))
            for i, name in enumerate(tags_by_artist)
        ],
    )
    return rows(
        workspace.run(learning.classify_tags_zero_shot, **options),
        "artist",
        "predicted_genre",
        "method",
    )


def test_entailment_model_classifies_tags_on_executors(workspace, model_dir):
    predictions = classify(
        workspace,
        {"A": ["Grunge"], "B": ["late bebop", "rock"], "C": []},
        model_dir=model_dir,
    )
    assert predictions == [
        ("A", "rock", "entailment"),
        ("B", "jazz", "entailment"),
        ("C", None, "entailment"),
    ]


def test_falls_back_to_tag_cooccurrence_without_model(workspace):
    tags_by_artist = {
        "A": ["Fuzz", "rock", "hard rock", "jazz"],
        "B": ["fuzz"],
        "C": ["jazz", "rock", "rock"],
        "D": ["gym"],
    }
    expected = [("A", "rock"), ("B", "rock"), ("C", "jazz"), ("D", None)]
    assert classify(workspace, tags_by_artist) == [
        (*row, "tag_context") for row in expected
    ]


def test_tag_context_classifies_more_artists_correctly_than_keywords(spark, sample_dir):
    true_labels = set(
        sql_rows(
            sample_dir,
            "SELECT artist_name, genre_name FROM artists JOIN genres USING (genre_id)",
        )
    )
    correct_by_context, correct_by_keyword = (
        true_labels & set(rows(job(spark, sample_dir), "artist", "predicted_genre"))
        for job in (learning.classify_tags_zero_shot, enrichment.classify_artist_genres)
    )
    assert correct_by_context > correct_by_keyword
