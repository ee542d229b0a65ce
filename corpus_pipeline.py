"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns, including any extra ones. Empty input produces empty output.
No stage truncates long texts.

    spark-submit --conf spark.checkpoint.dir=SHARED --conf spark.tuneloom.pseudonyms.secret=KEY \\
        corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--resume-dir SHARED/stages]
"""

import argparse
import hashlib
import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tuneloom.llm import decontamination, jobs, language_id, pseudonyms, simhash
from tuneloom.runtime import build_session, new_scratch_path, short_lived_scratch
from tuneloom.sources import folders

log = logging.getLogger("tuneloom.corpus_pipeline")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop the documents it rejects.

    Null texts and texts with no letters are dropped. Duplicate rows are kept or dropped together. Training covers
    every language, even one with only very long texts. A null ``lang`` does not cause a row to be dropped.
    Raises ``ValueError`` if the input is non-empty but no row has both a text and a language, since every row
    would otherwise be dropped.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("No document has both a text and a language to learn from.")
    return language_id.drop_rejected(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest ID in each cluster.

    Clusters link fingerprints within a Hamming distance of 3. Duplicate rows collapse into one, and all null and
    empty texts form a single cluster. Every shingle contributes to the fingerprint, regardless of text length.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Long texts are searched in full.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms in the full text of every row, including duplicates.

    Null texts stay null, and ``n_chars`` is adjusted by the change in text length.
    """
    key = jobs.get_pseudonym_key(spark)
    text_length = coalesce(length("text"), lit(0))
    if "n_chars" not in docs.columns:
        return pseudonyms.pseudonymize(docs, key)
    pseudonymized_df = pseudonyms.pseudonymize(
        docs.withColumn("n_chars", col("n_chars") - text_length), key
    )
    return pseudonymized_df.withColumn("n_chars", col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the tokens into sequences of length 1,024.

    A null or empty text yields only the end token. Long texts are split into as many chunks as needed.
    """
    return jobs.pack_corpus(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_pseudonyms", pseudonymize),
    ("packing", pack),
]


def _checkpoint_marker(spark: SparkSession, sf_dir: str) -> str:
    """Return the stage completion marker prefix, derived from the input tables, stage names and secret."""
    fingerprints = [
        folders.get_fingerprint(spark, path)
        for path in folders.glob_paths(
            spark, f"{sf_dir}/{{documents,benchmark}}.parquet"
        )
    ]
    run_inputs = [
        fingerprints,
        [name for name, _ in STAGES],
        spark.conf.get(jobs.PSEUDONYM_KEY_SETTING, None),
    ]
    return f"_stage-of-{hashlib.sha256(repr(run_inputs).encode()).hexdigest()[:16]}"


def _find_latest_checkpoint(
    spark: SparkSession, resume_dir: str, marker: str
) -> tuple[int, str | None]:
    """Return the number of completed stages and the latest checkpoint path, or ``(0, None)`` if there is none."""
    marker_paths = folders.glob_paths(spark, f"{resume_dir}/*/{marker}-*")
    return max(
        (
            (int(path.rpartition("-")[2]), path.rpartition("/")[0])
            for path in marker_paths
        ),
        default=(0, None),
    )


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    resume_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, logging each stage's input and output row counts.

    Each stage's result is written to shared storage and read back. If ``output`` is given, it must not exist yet
    and receives the final result. Most intermediate results still contain PII, so each is deleted as soon as the
    next is written.

    If ``resume_dir`` is set, intermediate results are checkpointed there and the latest survives an interruption.
    A later run with the same input and secret resumes from it. The caller must delete the interrupted run's files.
    """
    if output and folders.exists(spark, output):
        raise FileExistsError(f"{output} exists already. Name a new folder.")
    marker = _checkpoint_marker(spark, sf_dir) if resume_dir else None
    num_completed, checkpoint_path = (
        _find_latest_checkpoint(spark, resume_dir, marker) if resume_dir else (0, None)
    )
    if checkpoint_path:
        log.warning(
            "Resuming after %s. Remove %s afterwards: it may hold personal data.",
            STAGES[num_completed - 1][0],
            checkpoint_path,
        )
    docs = (
        spark.read.parquet(checkpoint_path)
        if checkpoint_path
        else jobs.read_table(spark, sf_dir, "documents")
    )
    with ExitStack() as previous_cleanup:
        for stage_number, (name, stage) in enumerate(
            STAGES[num_completed:], start=num_completed + 1
        ):
            with ExitStack() as current_cleanup:
                stage_dir, is_last = output or new_scratch_path(
                    spark
                ), stage_number == len(STAGES)
                if not is_last:
                    parent_dir = resume_dir or new_scratch_path(spark)
                    temp_dir_context = folders.new_folder_for_block(
                        spark, parent_dir, keep_on_error=bool(resume_dir)
                    )
                    stage_dir = current_cleanup.enter_context(temp_dir_context)
                with short_lived_scratch(spark):
                    result_df = stage(spark, docs, sf_dir)
                    result_df.write.parquet(stage_dir)
                if resume_dir and not is_last:
                    folders.touch(spark, f"{stage_dir}/{marker}-{stage_number}")
                input_count, docs = docs.count(), spark.read.schema(
                    result_df.schema
                ).parquet(stage_dir)
                log.info("%s: %d rows in, %d out", name, input_count, docs.count())
                previous_cleanup.close()
                previous_cleanup.push(current_cleanup.pop_all())
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--resume-dir",
        help="a shared folder for stage results, from which a stopped run goes on",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tuneloom").setLevel(logging.INFO)
    spark = build_session()
    if not spark.conf.get(jobs.PSEUDONYM_KEY_SETTING, None):
        parser.error(
            f"set {jobs.PSEUDONYM_KEY_SETTING}, or anyone could undo the pseudonyms"
        )
    run(spark, args.corpus, args.output, args.resume_dir)


if __name__ == "__main__":
    main()
