import logging
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import concat, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import stat_parquet_files
from tuneloom.llm import jobs
from tuneloom.runtime import materialize, new_scratch_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
OTHER_SYLLABLES = ["sch", "ein", "ung", "ö", "ber", "keit"]
# Dummy card number for testing.
CARD_NUMBER = "4111111111111111"


def write_corpus(spark, corpus_dir, rows, benchmark_items):
    documents_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA).withColumn(
            "n_chars", length("text").cast("long")
        )
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(
        spark, enumerate(benchmark_items), "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    clean_texts = {n: generate_text(n, 200_000 if n == 0 else 60) for n in range(10)}
    clean_texts |= {n: generate_text(n, 60, OTHER_SYLLABLES) for n in range(10, 20)}
    benchmark_item = generate_text(100, 15)
    edge_cases = {
        20: None,
        21: "12 34",
        22: clean_texts[1].upper(),
        23: clean_texts[0] + " ka",
        24: f"{generate_text(24, 30)} {benchmark_item}",
    }
    edge_cases |= {
        25: f"{generate_text(25, 30)} {CARD_NUMBER}",
        None: generate_text(26, 40),
    }
    rows = [
        (n, text, "aa" if n < 10 else "bb", "web") for n, text in clean_texts.items()
    ]
    rows += [rows[2], *((n, text, None, None) for n, text in edge_cases.items())]
    return (
        write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, [benchmark_item]),
        clean_texts | edge_cases,
    )


def test_each_stage_drops_only_expected_rows(spark, corpus):
    input_df, dropped_ids = jobs.read_table(spark, corpus[0], "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, input_df, corpus[0]))
        assert output_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        input_df = output_df
    assert dropped_ids == [[20, 21], [2, 22, 23], [24], []]
    assert input_df.filter("n_chars <> length(text)").isEmpty()


def test_packed_tokens_decode_to_retained_texts_and_intermediate_files_are_deleted(
    spark, corpus, caplog
):
    def list_scratch_files():
        return {
            file.name
            for file in Path(
                new_scratch_path(spark).removeprefix("file:")
            ).parent.rglob("*.parquet")
        }

    corpus_dir, texts = corpus
    tokens_by_doc = defaultdict(list)
    files_before = list_scratch_files()
    with caplog.at_level(logging.INFO, "tuneloom.corpus_pipeline"):
        packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert list_scratch_files() - files_before == {
        Path(file).name for file in packed_df.inputFiles()
    }
    assert "language_id: 28 rows in, 26 out" in caplog.text
    for chunk in packed_df.orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(jobs.PACKING_TOKENIZER))
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    card_text = decoded_texts.pop(25)
    assert decoded_texts == {doc_id: texts[doc_id] for doc_id in [*range(20), None]}
    assert (
        card_text[:-16] == texts[25][:-16]
        and card_text[-16:].isdigit()
        and CARD_NUMBER not in card_text
    )


@pytest.mark.parametrize("change", [None, "documents", "benchmark", "secret"])
def test_interrupted_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch, change
):
    def make_append_stage(letter):
        def stage(spark, docs, sf_dir):
            executed_stages.append(letter)
            if executed_stages == list("abc"):
                raise RuntimeError("stopped on purpose")
            return docs.withColumn("text", concat("text", lit(letter)))

        return letter, stage

    executed_stages = []
    resume_dir = tmp_path / "stages"
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_append_stage, "abcd")])
    corpus_dir = write_corpus(spark, tmp_path, [(1, "old ", "aa", "web")], [])
    with pytest.raises(RuntimeError, match="on purpose"):
        corpus_pipeline.run(spark, corpus_dir, resume_dir=str(resume_dir))
    checkpoint_files = stat_parquet_files(resume_dir)
    assert len({file.parent for file in checkpoint_files}) == 1

    if change == "secret":
        spark = spark.newSession()
        spark.conf.set(jobs.PSEUDONYM_KEY_SETTING, "made up for the test")
    elif change:
        create_df(spark, [(1, "new ")]).write.parquet(
            f"{corpus_dir}/{change}.parquet", mode="overwrite"
        )
    [row] = corpus_pipeline.run(
        spark, corpus_dir, str(tmp_path / "packed"), str(resume_dir)
    ).collect()
    assert row.text == ("new abcd" if change == "documents" else "old abcd")
    assert (
        "".join(executed_stages[3:]) == ("abcd" if change else "cd")
        and stat_parquet_files(resume_dir) == checkpoint_files
    )


def test_existing_output_dir_fails_fast(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, "no corpus", str(tmp_path))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )


def test_corpus_without_language_labels_raises(spark):
    with pytest.raises(ValueError, match="language"):
        corpus_pipeline.keep_identified_languages(
            spark, create_df(spark, [(1, "some words")], DOCUMENT_SCHEMA), ""
        )


def test_cli_requires_secret(spark, monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", "corpus", "packed"])
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert jobs.PSEUDONYM_KEY_SETTING in capsys.readouterr().err
