"""Jobs that run the operators with production settings on the tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text) as ``<table>.parquet``.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tuneloom.llm import (
    chat_format,
    decontamination,
    filter_audit,
    language_id,
    lm_scoring,
    packing,
    permutation_index,
    simhash,
    token_alignment,
    toxicity,
)
from tuneloom.llm.expressions import total
from tuneloom.llm.pseudonyms import pseudonymize_text
from tuneloom.llm.token_bytes import load_tokenizer
from tuneloom.llm.token_counts import count_tokens
from tuneloom.operators.skew import join_aggregates

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

TOXIC_GRADES = 3
LANGUAGE_FOLDS = 5
SCORING_FOLDS = 10
QUERY_ID_MODULUS = 100

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tuneloom.pseudonyms.secret"
TRIAL_KEY = "public trial key"

# DuckDB reference query for ``benchmark_overlap``. Checks every window at every position.
BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    )
), stretches AS (
    SELECT is_item, id, width, unnest(starts) AS start,
           unnest([array_to_string(words[first:first + width - 1], ' ') FOR first IN starts]) AS stretch
    FROM (
        SELECT *, range(1, len(words) - width + 2) AS starts
        FROM worded, (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0)
        WHERE NOT is_item OR width = least(len(words), 10)
    )
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.start, d.start + d.width)) AS word
    FROM stretches d JOIN stretches i USING (stretch)
    WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

# DuckDB reference query for ``filter_interactions``. Enumerates every filter order.
FILTER_INTERACTIONS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS bad, [
               if(len(words) < 200, 'A', ''),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ].list_filter(lambda letter: letter <> '') AS fails
    FROM worded LEFT JOIN labels USING (doc_id)
), letters(letter) AS (SELECT unnest(['A', 'B', 'C', 'D', 'E'])
), steps AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS ordered, step::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct(ordered)) = 5
), walked AS (
    SELECT *, ordered[step] AS letter, list_contains(fails, letter) AS failing,
           list_has_any(fails, ordered[:step - 1]) AS gone
    FROM (SELECT *, count(*) AS size FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, array_to_string(ordered, '') AS filter_order, step, letter,
           sum(if(NOT gone AND NOT failing, size, 0))::BIGINT AS kept,
           sum(if(NOT gone AND failing, size, 0))::BIGINT AS removed,
           sum(if(gone AND failing, size, 0))::BIGINT AS redundant,
           sum(if(failing AND len(fails) = 1, size, 0))::BIGINT AS unique_fails,
           sum(if(NOT gone AND failing AND good, size, 0))::BIGINT AS good_lost,
           sum(if(NOT gone AND failing AND bad, size, 0))::BIGINT AS toxic_lost
    FROM walked
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""

# DuckDB reference query for the exactly computed columns of ``language_model_scores``.
UNIGRAM_SCORES_SQL = r"""
WITH RECURSIVE bytes AS (
    SELECT doc_id, doc_id::VARCHAR AS digits, 0 AS bit, 4294967295 AS crc FROM documents
    UNION ALL
    SELECT doc_id, digits, bit + 1, xor(crc >> 1, 3988292384 * (xor(crc, ord(digits[bit // 8 + 1]) >> bit % 8) & 1))
    FROM bytes WHERE bit < 8 * length(digits)
), folds AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out FROM bytes WHERE bit = 8 * length(digits)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       fsum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If it is unset, warn and fall back to the public trial key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms.",
            PSEUDONYM_KEY_SETTING,
        )
    return key or TRIAL_KEY


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 (harmless) to 3, using a model trained on binary toxicity labels."""
    documents = read_table(spark, data_dir, "documents")
    grades = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = toxicity.fit_severity_model(documents, grades, split_top_grade=TOXIC_GRADES)
    return toxicity.score_toxicity(documents, model)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document, and return the rewritten text with the pseudonyms it contains."""
    result = pseudonymize_text(col("text"), get_pseudonym_key(spark)).alias("result")
    rewritten = read_table(spark, data_dir, "documents").select("doc_id", result)
    return rewritten.select(
        "doc_id", "result.*", size("result.pseudonyms").cast("long").alias("n_replaced")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed a 4,096-token context window."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the ids of the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ["documents", "benchmark"]
    )

    def summarize_items(item_ids: Column) -> Column:
        joined_ids = array_join(sort_array(item_ids.cast("array<string>")), ",")
        return struct(
            size(item_ids).cast("long").alias("n_items"),
            sha2(joined_ids, 256).alias("items_sha256"),
        )

    overlap = decontamination.find_contamination(
        documents, benchmark, describe_items=summarize_items
    )
    return overlap.select("doc_id", "n_words", "n_hit", "item_ids.*", "contaminated")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def _segment_digest_columns(segments: Column) -> list[Column]:
    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), array_join(turn["texts"], ""), lit("\n"))

    turns = flatten(segments["turns"])
    loss_text = array_join(segments["trained"], "")
    return [
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(transform(turns, serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        total(segments["characters"]).alias("formatted_chars"),
        total(segments["n_attachments"]).alias("n_attachments"),
        total(segments["content_tokens"]).alias("content_tokens"),
    ]


def audit_chat_format(
    conversations: DataFrame, max_turns: int = chat_format.MAX_TURNS
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows, then hash the turns and loss text parsed from the output.

    Hashing is sequential, so unlike the formatter, this audit has to reassemble each conversation's segments.
    """
    turns = conversations.withColumn("parts", chat_format.text_parts(col("text")))
    parsed_segment = struct(
        "segment",
        chat_format.parse_turns(col("text")).alias("turns"),
        chat_format.extract_loss_text(col("text"), col("loss_spans")).alias("trained"),
        length("text").alias("characters"),
        size("attachments").alias("n_attachments"),
        "content_tokens",
    )
    formatted = chat_format.format_conversations(turns, max_turns=max_turns)
    single_segment = formatted.filter("n_segments = 1").select(
        "conv_id", array(parsed_segment).alias("segments")
    )
    reassembled = (
        formatted.filter("n_segments > 1")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(parsed_segment)))
    )
    return single_segment.union(reassembled).select(
        "conv_id", *_segment_digest_columns(col("segments"))
    )


def pack_corpus(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece with its token ids and their checksum."""
    pieces = packing.pack_documents(
        documents,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        end_id=END_OF_DOCUMENT,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "token_ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return pack_corpus(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = permutation_index.build_index(embeddings)
    return permutation_index.search(
        index, embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def _is_held_out(folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(LANGUAGE_FOLDS)
    predictions = language_id.identify_languages(
        documents, language_id.fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed per language, filter order and step, and how many of them are good or toxic.

    The five filters reject short (A), repetitive (B) and uppercase-heavy (C) documents, those with markup (D), and
    duplicates (E). A document counts as good or toxic if any of its labels marks it as such.
    """
    documents, labels = (
        read_table(spark, data_dir, name) for name in ["documents", "labels"]
    )
    flags = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 1) AS good"), expr("bool_or(toxic = 1) AS toxic")
    )
    filter_results = join_aggregates(
        filter_audit.evaluate_filters(documents), flags, "doc_id", "left"
    )
    return filter_audit.audit_filter_orders(
        filter_results, {"good_lost": col("good"), "toxic_lost": col("toxic")}
    )


def tokenizer_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and return statistics and a digest of the groups."""
    documents = read_table(spark, data_dir, "documents")
    paths = (
        tokenizer_path(name, tokenizer_dir)
        for name in [PACKING_TOKENIZER, COUNTING_TOKENIZER]
    )
    tokenizers = token_alignment.TokenizerPair(*map(load_tokenizer, paths))

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    aligned = token_alignment.align_documents(
        documents, tokenizers, keep_of_groups=hash_groups
    )
    return token_alignment.score_links(
        aligned, token_alignment.count_id_pairs(aligned)
    ).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups AS groups_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability. One tenth of the documents are ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(SCORING_FOLDS)
    scored = lm_scoring.score_documents(
        documents, lm_scoring.fit_ngram_model(documents.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
