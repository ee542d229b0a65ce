from collections import Counter

import pytest

from tests.llm.support import create_df
from tuneloom.llm.training_sample import build_training_sample

SCHEMA = "id long, text string, label string"


def collect_sample(df, max_rows=60, max_bytes=10_000):
    return build_training_sample(
        df.select("id", "text"), df.select("id", "label"), max_rows, max_bytes, 0
    ).to_pylist()


@pytest.fixture(scope="module")
def lopsided(spark):
    return create_df(
        spark,
        [(n, f"text {n:05}", "rare" if n < 5 else "common") for n in range(2000)],
        SCHEMA,
    )


def test_keeps_all_rows_of_rare_label_within_row_limit(lopsided):
    sample = collect_sample(lopsided)
    assert 40 <= len(sample) <= 60
    assert Counter((row["label"], row["label_rows"]) for row in sample)["rare", 5] == 5


def test_sample_respects_byte_limit_and_is_independent_of_partitioning(lopsided):
    sample = collect_sample(lopsided, max_bytes=205)
    assert len(sample) == 20
    assert collect_sample(lopsided.repartition(5), max_bytes=205) == sample


def test_drops_incomplete_and_duplicate_rows(spark):
    rows = [
        (1, "kept", "a"),
        (1, "kept", "a"),
        (None, "x", "a"),
        (2, None, "a"),
        (3, "", "a"),
        (4, "x", None),
    ]
    assert [row["text"] for row in collect_sample(create_df(spark, rows, SCHEMA))] == [
        "kept"
    ]


def test_rejects_more_labels_than_max_rows(spark):
    with pytest.raises(ValueError, match="every label"):
        collect_sample(
            create_df(spark, [(n, "x", str(n)) for n in range(4)], SCHEMA), max_rows=3
        )


def test_label_with_only_long_texts_keeps_those_that_fit_or_falls_back_to_shortest(
    spark,
):
    df = create_df(
        spark,
        [
            (0, "x" * 900, "long"),
            (1, "y" * 700, "long"),
            (2, "z" * 400, "a"),
            (3, "tiny", "a"),
        ],
        SCHEMA,
    )
    lengths = [
        sorted(len(row["text"]) for row in collect_sample(df, max_bytes=limit))
        for limit in [100, 3000]
    ]
    assert lengths == [[4, 700], [4, 400, 700, 900]]
