import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tuneloom.llm import jobs, language_id

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu"],
    "bb": ["sch", "ein", "ung", "ö"],
    "cc": ["да", "ни", "по", "ст"],
}


def generate_language_text(language, seed, num_words=30):
    return generate_text(seed, num_words, SYLLABLES[language])


def generate_labelled_rows(count):
    return [
        (n, generate_language_text(language, n), language)
        for n in range(count)
        for language in [list(SYLLABLES)[n % 3]]
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "kalo", "zz"),
        (500, None, "zz"),
        (501, "kalo", None),
        (502, "123", "aa"),
    ]
    return language_id.fit_language_model(
        with_conflicting_columns(
            create_df(spark, generate_labelled_rows(90) + edge_cases, LABELLED_SCHEMA)
        ),
        steps=200,
    )


def test_held_out_sample_documents_are_identified_and_scores_are_calibrated(
    spark, sample_dir, sample_documents
):
    predictions = collect_by_id(jobs.document_languages(spark, sample_dir))
    assert len(predictions) == len(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions.values()
    )
    held_out = [
        (predictions[row["doc_id"]], row["lang"])
        for row in sample_documents
        if predictions[row["doc_id"]].held_out
    ]
    accuracy = np.mean([row.lang_pred == language for row, language in held_out])
    assert accuracy >= 0.98
    assert np.mean([row.score for row, _ in held_out]) == pytest.approx(
        accuracy, abs=0.02
    )
    assert np.mean([row.rejected for row in predictions.values()]) <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "leak" if zlib.crc32(b"%d" % n) % 5 == 0 else language)
        for n, text, language in generate_labelled_rows(45)
    ]
    create_df(spark, rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.lang_pred for row in jobs.document_languages(spark, str(tmp_path)).collect()
    } == set(SYLLABLES)


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 34 !!", "☕ ½ _"]
    predictions = language_id.identify_languages(
        create_df(spark, [(None, text) for text in texts] * 2), model
    ).collect()
    assert [row[1:] for row in predictions] == [("und", 0.0, True)] * 10


def test_unknown_script_is_rejected_but_assigned_a_known_language(spark, model):
    documents_df = create_documents_df(
        spark,
        ["これは日本語の文章です", generate_language_text("cc", 1000).upper(), None],
    )
    predictions = collect_by_id(language_id.identify_languages(documents_df, model))
    assert model.languages == tuple(SYLLABLES)
    assert predictions[0].lang_pred in SYLLABLES and predictions[0].rejected
    assert predictions[1].lang_pred == "cc" and not predictions[1].rejected
    accepted_df = language_id.drop_rejected(documents_df, model)
    assert accepted_df.collect() == documents_df.filter("doc_id = 1").collect()
    assert "Exchange" not in get_executed_plan(accepted_df)


def test_unknown_language_in_known_script_is_rejected_unless_quoted(spark, model):
    unknown_text = generate_text(1, 40, ["kil", "mon", "ul", "ak", "lim"])
    texts = [
        unknown_text,
        f"{generate_language_text('aa', 2, 120)} {unknown_text}",
        "ka",
        "kalo kil",
    ]
    assert model.probabilities(model.evidence(pa.array([unknown_text]))).max() > 0.9
    assert set(
        collect_by_id(
            language_id.drop_rejected(create_documents_df(spark, texts), model)
        )
    ) == {1, 2, 3}


def test_single_language_model_rejects_other_languages(spark):
    fitted_model = language_id.fit_language_model(
        create_df(spark, generate_labelled_rows(60)[::3], LABELLED_SCHEMA), steps=10
    )
    documents_df = create_documents_df(
        spark, [generate_language_text(language, 1000) for language in SYLLABLES]
    )
    assert set(
        collect_by_id(language_id.drop_rejected(documents_df, fitted_model))
    ) == {0}


def test_no_documents_are_rejected_when_training_texts_have_low_overlap(spark):
    letters = [chr(0x4E00 + offset) for offset in range(500)]
    rows = [
        (n, generate_text(n, 200, letters), "aa" if n < 20 else None) for n in range(60)
    ]
    documents_df = create_df(spark, rows, LABELLED_SCHEMA)
    assert (
        language_id.drop_rejected(
            documents_df, language_id.fit_language_model(documents_df, steps=10)
        ).count()
        == 60
    )


def test_repeated_phrase_does_not_dominate_prediction(spark, model):
    texts = [
        f"{generate_language_text('bb', 1, 60)} {phrase * 400}"
        for phrase in ["Kalo mi. ", "Xyzzy quux! "]
    ]
    predictions = language_id.identify_languages(
        create_documents_df(spark, texts), model
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [("bb", False)] * 2


def test_long_texts_are_not_truncated(model):
    texts = [
        generate_language_text("aa", 1, 20_000)
        + " "
        + generate_language_text("bb", 2, 200_000),
        generate_language_text("aa", 3),
    ]
    assert list(model.predict(pa.array(texts))[0]) == ["bb", "aa"]


def test_evidence_is_independent_of_batching(model):
    texts = [
        generate_language_text("aa", 1, 9_000),
        "ka",
        "",
        generate_language_text("bb", 2, 7_000),
        "ein",
    ]
    batched = model.evidence(pa.array(texts))
    unbatched = [model.evidence(pa.array([text])) for text in texts]
    assert np.allclose(
        batched.logits, np.vstack([evidence.logits for evidence in unbatched])
    )
    assert np.array_equal(
        batched[1:], np.hstack([evidence[1:] for evidence in unbatched])
    )
    assert batched.subwords[1] == len(
        ["k", "a", "_k", "ka", "a_", "_ka", "ka_", "_ka_"]
    )


def test_classifies_many_languages(spark):
    alphabets = {
        f"l{n:02}": [chr(0x4E00 + 4 * n + offset) for offset in range(4)]
        for n in range(20)
    }
    rows = [
        (n, generate_text(n, 40, alphabets[language]), language)
        for n in range(140)
        for language in [f"l{n % 20:02}"]
    ]
    fitted_model = language_id.fit_language_model(
        create_df(spark, rows[:120], LABELLED_SCHEMA), steps=200
    )
    assert list(
        fitted_model.predict(pa.array([text for _, text, _ in rows[120:]]))[0]
    ) == list(alphabets)


def test_model_without_labels_predicts_undetermined(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    fitted_model = language_id.fit_language_model(empty_df)
    assert language_id.identify_languages(empty_df, fitted_model).count() == 0
    assert language_id.identify_languages(
        create_documents_df(spark, ["word"]), fitted_model
    ).first()[1:] == ("und", 0.0, True)


def test_languages_with_only_long_texts_or_large_alphabets_are_retained_in_mixed_corpus(
    spark, sample_documents
):
    letters = [chr(0x4E00 + offset) for offset in range(3_000)]
    rows = [(row["doc_id"], row["text"], row["lang"]) for row in sample_documents]
    rows += [
        (-n, generate_text(n, 300, letters), "wide" if n <= 20 else None)
        for n in range(1, 61)
    ]
    rows += [
        (-n, generate_language_text("cc", n, 100_000), "long" if n < 103 else None)
        for n in range(100, 105)
    ]
    documents_df = create_df(spark, rows, LABELLED_SCHEMA)
    predictions_df = language_id.identify_languages(
        documents_df.filter("doc_id < 0"), language_id.fit_language_model(documents_df)
    )
    assert Counter(
        row.lang_pred for row in predictions_df.collect() if not row.rejected
    ) == {"wide": 60, "long": 5}


def test_logits_match_mean_embedding_reference(model):
    def hash_to_bucket(subword):
        hash_value = 1
        for character in subword:
            hash_value = (hash_value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            hash_value ^= hash_value >> 29
        return (hash_value >> 64 - language_id.BUCKET_BITS) + 1

    words = ["\0kalo\0", "\0ein\0", "\0да\0"]
    subwords = [
        word[start : start + size]
        for word in words
        for size in range(1, 5)
        for start in range(len(word) - size + 1)
    ]
    mean_embedding = np.mean(
        [
            model.embeddings[hash_to_bucket(subword)]
            for subword in subwords
            if subword != "\0"
        ],
        axis=0,
    )
    assert model.evidence(pa.array(["Kalo, ein 1 да"])).logits[0] == pytest.approx(
        mean_embedding @ model.weights, abs=1e-4
    )


def test_ties_resolve_to_first_language(model):
    [language], [score] = replace(model, weights=0 * model.weights).predict(
        pa.array([generate_language_text("cc", 1)])
    )
    assert (language, score) == ("aa", pytest.approx(1 / 3, abs=0.01))
