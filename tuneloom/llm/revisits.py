"""Resolve "not modified" revisit records in a web archive to their original responses.

When a server returns 304, the crawler stores only the headers. The payload comes from the latest prior full
response for the same canonical URL, provided that the validators match. Selected headers are then updated
following HTTP cache semantics (RFC 9111, sections 3.2 and 4.3.4).

The as-of join shuffles only URLs and timestamps. To handle skew, it partitions each URL's timeline into periods
and forward-fills the latest response time across them, so even a URL with a third of all records is spread over
many tasks. A Bloom filter prunes unreferenced payloads, and the rest are shuffled once. Only payloads of
frequently revisited pages are shuffled again, so that their revisits can be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    flatten,
    floor,
    least,
    lit,
    lower,
    split,
    struct,
    substring_index,
    transform,
    unix_seconds,
    upper,
    when,
)

from tuneloom.llm.documents import broadcast_if_small, bloom_prefilter
from tuneloom.llm.warc_records import canonical_url, header_value
from tuneloom.operators.ranking import first_row_per_key
from tuneloom.operators.skew import join_aggregates
from tuneloom.runtime import materialize, enable_skew_splits

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Freshness and identity headers. Headers describing the stored payload and hop-by-hop headers are never updated.
PERMITTED_HEADERS = [
    "Age",
    "Cache-Control",
    "Content-Location",
    "Date",
    "ETag",
    "Expires",
    "Last-Modified",
    "Vary",
]
PERIOD_SECONDS = 3600
MAX_REVISITS_IN_PLACE = 100

_CAPTURE_KEY = ["canonical_url", "warc_date"]
_ORIGINAL_KEY = ["canonical_url", "original_date"]


def _find_latest_prior_responses(timeline: DataFrame, period_seconds: int) -> DataFrame:
    """Find the ``original_date`` of the latest full response strictly before each URL and time with ``revisits``."""
    captures = (
        timeline.dropna(subset=_CAPTURE_KEY)
        .groupBy(*_CAPTURE_KEY)
        .agg(
            count_if("is_revisit").alias("revisits"),
            bool_or(~col("is_revisit")).alias("fetched"),
        )
        .withColumn("period", floor(unix_seconds("warc_date") / period_seconds))
        .withColumn("fetched_at", when(col("fetched"), col("warc_date")))
    )

    def latest_prior_fetch(order_column: str, *partition_columns: str) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("fetched_at").over(window)

    periods = captures.groupBy("canonical_url", "period").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    forward_filled = periods.select(
        "canonical_url",
        "period",
        latest_prior_fetch("period", "canonical_url").alias("carried"),
    )
    return (
        captures.withColumn(
            "in_period", latest_prior_fetch("warc_date", "canonical_url", "period")
        )
        .filter("revisits > 0")
        .join(forward_filled, ["canonical_url", "period"])
        .select(
            *_CAPTURE_KEY,
            "revisits",
            coalesce("in_period", "carried").alias("original_date"),
        )
        .filter("original_date IS NOT NULL")
    )


def _join_originals(
    revisits: DataFrame, matches: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join each revisit to its matched ``original`` response, which is null for unmatched revisits."""
    originals = first_row_per_key(
        bloom_prefilter(responses, matches, _ORIGINAL_KEY),
        _ORIGINAL_KEY,
        [desc("original")],
    )
    revisit_counts = matches.groupBy(*_ORIGINAL_KEY).agg(
        F.sum("revisits").alias("revisits")
    )
    hot_keys = broadcast_if_small(
        revisit_counts.filter(col("revisits") > MAX_REVISITS_IN_PLACE).select(
            *_ORIGINAL_KEY
        )
    )
    matched = revisits.join(matches.drop("revisits"), _CAPTURE_KEY)
    if hot_keys.isEmpty():
        joined = matched.join(originals, _ORIGINAL_KEY)
    else:
        skew_joined = join_aggregates(
            *(
                side.join(hot_keys, _ORIGINAL_KEY, "left_semi")
                for side in [matched, originals]
            ),
            _ORIGINAL_KEY,
        )
        joined = (
            matched.join(hot_keys, _ORIGINAL_KEY, "left_anti")
            .join(originals, _ORIGINAL_KEY)
            .unionByName(skew_joined)
        )
    return joined.unionByName(
        revisits.join(matches, _CAPTURE_KEY, "left_anti"), allowMissingColumns=True
    )


def _revisit_outcome() -> Column:
    """Classify a revisit. ETag takes precedence over Last-Modified, and comparable payload digests must match."""
    etag, stored_etag = (
        header_value(col(side), "ETag") for side in ["headers", "original.headers"]
    )
    mtime, stored_mtime = (
        header_value(col(side), "Last-Modified")
        for side in ["headers", "original.headers"]
    )
    # A weak ETag matches a stored strong one, but not the reverse: a weak ETag does not guarantee identical bytes.
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))

    digest = upper("payload_digest")
    stored_digest = upper("original.payload_digest")
    same_algorithm = substring_index(digest, ":", 1) == substring_index(
        stored_digest, ":", 1
    )
    validators_match = least(
        coalesce(etag_matches, mtime == stored_mtime),
        when(same_algorithm, digest == stored_digest),
    )
    return (
        when(col("original").isNull(), "no_original")
        .when(validators_match.isNull(), "no_validator")
        .when(validators_match, "resolved")
        .otherwise("validator_mismatch")
    )


def merge_headers(
    stored: Column, incoming: Column, permitted: Sequence[str] = PERMITTED_HEADERS
) -> Column:
    """Upsert the permitted ``incoming`` headers into ``stored``, replacing all stored lines with the same name.

    Headers listed in the incoming ``Connection`` header are hop-by-hop and are never updated.
    """
    hop_by_hop_names = split(
        lower(coalesce(header_value(incoming, "Connection"), lit(""))), r"\s*,\s*"
    )
    incoming_names = transform(incoming["name"], lower)

    def is_updated(header: Column) -> Column:
        name = lower(header["name"])
        allowed = name.isin(
            [header_name.lower() for header_name in permitted]
        ) & ~array_contains(hop_by_hop_names, name)
        return coalesce(allowed & array_contains(incoming_names, name), lit(False))

    unchanged = F.filter(stored, lambda header: ~is_updated(header))
    updates = F.filter(incoming, is_updated)
    return flatten(array_compact(array(unchanged, updates)))


def resolve_revisits(
    records: DataFrame,
    *,
    permitted_headers: Sequence[str] = PERMITTED_HEADERS,
    period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``parse_records``, including duplicates.

    Each revisit is matched to the latest strictly earlier full response (status 200 and not truncated). Timestamp
    ties are broken by the greatest record id. There is no fallback to an older response if validation fails.

    The output has the revisit's ``record_id``, ``target_uri``, ``canonical_url`` and ``warc_date``, plus
    ``original_id``, ``original_date`` and ``outcome``:

    - ``resolved``: the validators match. The merged ``headers`` and the ``payload`` are populated only in this case.
    - ``validator_mismatch``: the revisit refers to a different version than the stored response.
    - ``no_validator``: the records cannot be compared by ETag, Last-Modified or a digest of the same algorithm.
    - ``no_original``: there is no earlier full response, or the revisit lacks a usable URL or date.

    Other records and other columns are ignored.
    """
    enable_skew_splits(records.sparkSession)
    is_full_response = (
        (col("warc_type") == "response")
        & (col("status") == 200)
        & ~col("truncated").eqNullSafe(True)
    )
    is_revisit = (col("warc_type") == "revisit") & col("profile").contains(
        NOT_MODIFIED_PROFILE
    )
    records = records.withColumn("canonical_url", canonical_url(col("target_uri")))

    revisit_struct = when(
        col("warc_type") == "revisit",
        struct("record_id", "target_uri", "payload_digest", "headers"),
    )
    timeline = materialize(
        records.filter(is_revisit | is_full_response).select(
            *_CAPTURE_KEY, revisit_struct.alias("revisit")
        )
    )
    timeline = timeline.withColumn("is_revisit", col("revisit").isNotNull())
    matches = materialize(_find_latest_prior_responses(timeline, period_seconds))
    revisits = timeline.filter("is_revisit").select(*_CAPTURE_KEY, "revisit.*")
    responses = records.filter(is_full_response).select(
        "canonical_url",
        col("warc_date").alias("original_date"),
        struct("record_id", "payload_digest", "headers", "payload").alias("original"),
    )

    is_resolved = col("outcome") == "resolved"
    merged_headers = merge_headers(
        col("original.headers"), col("headers"), permitted_headers
    )
    return (
        _join_originals(revisits, matches, responses)
        .withColumn("outcome", _revisit_outcome())
        .select(
            "record_id",
            "target_uri",
            *_CAPTURE_KEY,
            col("original.record_id").alias("original_id"),
            "original_date",
            "outcome",
            when(is_resolved, merged_headers).alias("headers"),
            when(is_resolved, col("original.payload")).alias("payload"),
        )
    )
