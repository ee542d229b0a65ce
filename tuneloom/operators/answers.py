"""Parse recorded external API responses into artist tags and track catalog fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    forall,
    from_json,
    get,
    lit,
    max_by,
    struct,
    when,
)

from tuneloom import schemas
from tuneloom.functions.json_text import with_parsed_json
from tuneloom.operators.skew import join_aggregates

HTTP_OK = 200
HTTP_NOT_FOUND = 404

ANY_OBJECT_SCHEMA = "STRUCT<error STRING>"

TRACK_COLUMNS = ["track_id", "track_name", "artist", *schemas.CATALOG_FIELDS]


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Return the ``attempts`` count and latest success per ``lookup_key``, falling back to the latest failure."""
    precedence = struct(col("status").eqNullSafe(HTTP_OK), "response_id")
    deduplicated = responses.groupBy("lookup_key").agg(
        count("*").alias("attempts"),
        max_by(struct("status", "body"), precedence).alias("response"),
    )
    return deduplicated.select("lookup_key", "attempts", "response.*")


def parse_responses(responses: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with the parsed ``answer``, which is null unless the request succeeded with a JSON object."""
    successful_body = when(col("status") == HTTP_OK, col("body"))
    return with_parsed_json(responses, "answer", successful_body, schema).drop("body")


def look_up(
    df: DataFrame, join_key: str, responses: DataFrame, schema: str
) -> DataFrame:
    """Left join ``attempts``, ``status`` and ``answer`` onto each row. Only matched response bodies are parsed."""
    deduplicated = deduplicate_responses(responses).withColumnRenamed(
        "lookup_key", join_key
    )
    return parse_responses(join_aggregates(df, deduplicated, join_key, "left"), schema)


def failure_reason(usable: Column) -> Column:
    """Return the reason a lookup failed, or null if its response is usable."""
    return (
        when(usable, None)
        .when(col("attempts").isNull(), "never_asked")
        .when(col("status") == HTTP_OK, "bad_body")
        .when(col("status") == HTTP_NOT_FOUND, "not_found")
        .otherwise("failed")
    )


def get_failed_keys(lookup_results: DataFrame, key: str) -> DataFrame:
    """Return the keys that have a failure ``reason``, along with their last status."""
    return lookup_results.filter("reason IS NOT NULL").select(
        col(key).alias("lookup_key"), "status", "reason"
    )


def artist_tags(artists: DataFrame, tag_responses: DataFrame) -> DataFrame:
    """Add ``genres`` to rows with an ``artist``: its tags joined by ";", or "" if the lookup failed."""
    tag_names = col("answer.toptags.tag.name")
    usable = forall(tag_names, lambda name: name.isNotNull())
    return look_up(
        artists, "artist", tag_responses, schemas.TAG_RESPONSE_SCHEMA
    ).select(
        *artists.columns,
        when(usable, array_join(tag_names, ";")).otherwise("").alias("genres"),
        "status",
        failure_reason(usable).alias("reason"),
    )


def with_track_fields(parsed_responses: DataFrame) -> DataFrame:
    """Flatten a track ``answer`` into catalog columns and add ``usable``, true if all required fields are non-null."""
    tracks = parsed_responses.select(
        "*",
        col("answer.name").alias("track_name"),
        from_json(get("answer.artists", 0), schemas.ARTIST_ITEM_SCHEMA)["name"].alias(
            "artist"
        ),
        col("answer.album.name").alias("album"),
        col("answer.album.id").alias("album_id"),
        "answer.duration_ms",
        "answer.explicit",
        "answer.popularity",
        "answer.album.release_date",
    )
    required_columns = ["track_name", "artist", "album", "duration_ms", "popularity"]
    usable = expr(" AND ".join(f"{column} IS NOT NULL" for column in required_columns))
    return tracks.withColumn("usable", usable).drop("answer")


def track_metadata(track_ids: DataFrame, track_responses: DataFrame) -> DataFrame:
    """Return each input ``track_id`` with its catalog fields, or a ``reason`` if the lookup failed."""
    tracks = with_track_fields(
        look_up(track_ids, "track_id", track_responses, schemas.TRACK_RESPONSE_SCHEMA)
    )
    return tracks.select(
        *TRACK_COLUMNS, "status", failure_reason(col("usable")).alias("reason")
    )


def catalog_tracks(track_responses: DataFrame) -> DataFrame:
    """Return all tracks whose latest successful response is usable, including unplayed tracks."""
    tracks = with_track_fields(
        parse_responses(
            deduplicate_responses(track_responses), schemas.TRACK_RESPONSE_SCHEMA
        )
    )
    return (
        tracks.filter("usable")
        .withColumnRenamed("lookup_key", "track_id")
        .select(*TRACK_COLUMNS)
    )


def pending_keys(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Return unresolved ``lookup_key`` rows. A successful response with any JSON object counts as resolved."""
    lookup_results = look_up(keys, "lookup_key", responses, ANY_OBJECT_SCHEMA)
    return lookup_results.filter("answer IS NULL").select(
        "lookup_key",
        coalesce("attempts", lit(0)).alias("attempts"),
        failure_reason(usable=lit(False)).alias("reason"),
    )


def with_resolved(attempts: DataFrame) -> DataFrame:
    """Add ``resolved``, true if the attempt succeeded with a JSON object, so its key is no longer pending."""
    parsed = with_parsed_json(
        attempts,
        "answer",
        when(col("status") == HTTP_OK, col("body")),
        ANY_OBJECT_SCHEMA,
    )
    return parsed.withColumn("resolved", col("answer").isNotNull()).drop("answer")
