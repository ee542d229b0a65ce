import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    get_executed_plan,
    generate_text,
)
from tuneloom.llm import jobs, ragged, toxicity

GRADE_SCHEMA = "doc_id long, grade int"
# Synthetic placeholders for insults of each severity grade.
INSULTS = {0: "", 1: "grumph", 2: "blatz", 3: "zorkle"}


def graded_text(number):
    return f"{generate_text(number, 30)} {INSULTS[number % 4]} {generate_text(-number, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    documents_df = create_documents_df(spark, map(graded_text, range(400)))
    return toxicity.fit_severity_model(
        documents_df, create_df(spark, [(n, n % 4) for n in range(400)], GRADE_SCHEMA)
    )


def test_ordinal_model_predicts_held_out_grades(spark, model):
    predictions = toxicity.score_toxicity(
        create_df(spark, [(n, graded_text(n)) for n in range(400, 600)]), model
    ).collect()
    assert np.all(np.diff(model.thresholds) > 0) and len(model.thresholds) == 3
    assert np.mean([row.grade == row.doc_id % 4 for row in predictions]) >= 0.97
    assert (
        np.mean([abs(row.expected_severity - row.doc_id % 4) for row in predictions])
        < 0.2
    )


def test_expected_severity_follows_cumulative_link(spark, model):
    probs = model.probabilities(pa.array(["blatz", ""]))
    assert np.allclose(probs.sum(axis=1), 1)
    logits = np.log(probs.cumsum(axis=1)[:, :-1] / (1 - probs.cumsum(axis=1)[:, :-1]))
    assert np.ptp(logits[0] - logits[1]) < 1e-4
    [row] = toxicity.score_toxicity(
        create_documents_df(spark, ["blatz"]), model
    ).collect()
    assert row.expected_severity == pytest.approx(probs[0] @ [0, 1, 2, 3], abs=1e-6)


def test_severity_matches_naive_passage_scoring(model, monkeypatch):
    monkeypatch.setattr(toxicity, "PASSAGE_STEP", 20)
    weights = dict(zip(model.features, model.weights))

    def score_passage(passage):
        words = ragged.Words.of(pa.array([" ".join(passage)]))
        counts = Counter([*words.hashes(), *~words.hashes(toxicity.STEM_BYTES)])
        return sum(
            weights.get(feature, 0) * math.log1p(count)
            for feature, count in counts.items()
        )

    def compute_expected_severity(words):
        max_score = max(
            score_passage(words[start : start + 40])
            for start in range(0, len(words) + 1, 20)
        )
        return sum(
            1 / (1 + math.exp(threshold - max_score)) for threshold in model.thresholds
        )

    texts = [
        "",
        "blatz blatz",
        *(" ".join(graded_text(n * step) for n in range(1, 7)) for step in [1, 2, 4]),
    ]
    actual = model.probabilities(pa.array(texts)) @ model.grades
    assert actual == pytest.approx(
        [compute_expected_severity(text.split()) for text in texts]
    )


def test_ties_resolve_to_lower_grade(spark):
    tied_model = toxicity.SeverityModel(
        np.array([0, 1]), np.zeros(1), np.empty(0, np.uint64), np.empty(0)
    )
    assert toxicity.score_toxicity(
        create_documents_df(spark, ["word"]), tied_model
    ).first()[1:] == (0.5, 0, 0.5, False)


def test_threshold_gradients_match_finite_differences():
    scores = np.array([0.3, -1.0, 2.0])
    thresholds = np.array([-0.5, 1.5])
    levels = np.array([0, 1, 2])

    def loss(cutpoints):
        probs = np.diff(
            1 / (1 + np.exp(scores[:, None] - cutpoints)), prepend=0, append=1
        )
        return -np.log(probs[np.arange(3), levels]).sum()

    lower, upper = toxicity._threshold_gradients(scores, thresholds, levels)
    numerical_gradients = [
        (loss(thresholds + step) - loss(thresholds - step)) / 2e-6
        for step in np.eye(2) * 1e-6
    ]
    assert np.allclose(lower[1:] + upper[:-1], numerical_gradients)


def test_detects_toxicity_at_end_of_long_text_and_ignores_case(spark, model):
    long_text = "harmless filler " * 200_000
    predictions = collect_by_id(
        toxicity.score_toxicity(
            create_documents_df(spark, [long_text, long_text + "zorkle", "“ZORKLE”!!"]),
            model,
        )
    )
    assert [predictions[n].toxic for n in range(3)] == [False, True, True]


def test_scores_edge_cases_as_non_toxic_without_shuffle(spark, model):
    scored_df = toxicity.score_toxicity(
        create_df(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2), model
    )
    assert [row.grade for row in scored_df.collect()] == [0] * 2 * len(EDGE_CASE_TEXTS)
    assert "Exchange" not in get_executed_plan(scored_df)
    assert toxicity.score_toxicity(create_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels, grade",
    [([], 0), ([(0, None), (None, 1)], 0), ([(0, 2), (1, 2), (9, 0)], 2)],
)
def test_predicts_constant_with_fewer_than_two_grades(spark, labels, grade):
    documents_df = create_documents_df(spark, ["one", "two", None])
    fitted_model = toxicity.fit_severity_model(
        documents_df, create_df(spark, labels, GRADE_SCHEMA), split_top_grade=3
    )
    assert {
        row.expected_severity
        for row in toxicity.score_toxicity(documents_df, fitted_model).collect()
    } == {grade}


def test_predicts_class_prior_when_texts_have_no_words(spark):
    documents_df = create_documents_df(spark, ["!", "?", "..."])
    fitted_model = toxicity.fit_severity_model(
        documents_df,
        create_df(spark, [(0, 0), (1, 0), (2, 1)], GRADE_SCHEMA),
        split_top_grade=3,
    )
    assert toxicity.score_toxicity(
        documents_df, fitted_model
    ).first().toxic_probability == pytest.approx(1 / 3, abs=0.01)


def test_detects_toxicity_in_held_out_sample_documents(spark, tables_dir):
    data_dir = str(tables_dir / "sf0.1")
    documents_df, labels_df = (
        jobs.read_table(spark, data_dir, name) for name in ["documents", "labels"]
    )
    train_df = labels_df.filter("doc_id % 5 <> 0")
    fitted_model = toxicity.fit_severity_model(
        documents_df, train_df, grade_column="toxic", split_top_grade=3
    )
    held_out_df = labels_df.filter("doc_id % 5 = 0").selectExpr(
        "doc_id", "toxic AS label"
    )
    predictions = (
        toxicity.score_toxicity(documents_df, fitted_model)
        .join(held_out_df, "doc_id")
        .collect()
    )
    assert list(fitted_model.grades) == [0, 1, 2, 3]
    assert np.mean([row.toxic for row in predictions if row.label]) >= 0.8
    assert np.mean([row.toxic for row in predictions if not row.label]) <= 0.01

    texts = dict(
        documents_df.join(held_out_df, "doc_id").select("doc_id", "text").collect()
    )
    clean_texts = [
        texts[row.doc_id]
        for row in sorted(predictions)
        if not row.label and not row.toxic
    ][:500]
    toxic_text = next(
        texts[row.doc_id] for row in sorted(predictions) if row.label and row.toxic
    )
    concatenated_df = create_documents_df(
        spark,
        [
            " ".join(clean_texts),
            " ".join([*clean_texts[:250], toxic_text, *clean_texts[250:]]),
        ],
    )
    assert [
        row.toxic
        for row in sorted(
            toxicity.score_toxicity(concatenated_df, fitted_model).collect()
        )
    ] == [False, True]


def test_job_scores_every_document(spark, sample_dir, sample_documents):
    assert set(collect_by_id(jobs.toxicity_severity(spark, sample_dir))) == {
        row["doc_id"] for row in sample_documents
    }
