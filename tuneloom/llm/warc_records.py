"""Column expressions for parsing WARC records (ISO 28500) and canonicalizing their URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    least,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from tuneloom.llm.expressions import interleave, let

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETERS = ["utm_[a-z]+", "fbclid", "gclid", "msclkid"]

_BLANK_LINE = "\r\n\r\n"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes (RFC 3986, 6.2.2)."""

    def normalize_escape(escape: Column) -> Column:
        character = char(conv(substring(escape, 2, 2), 16, 10).cast("int"))
        return when(character.rlike(r"\A[A-Za-z0-9._~-]\z"), character).otherwise(
            upper(escape)
        )

    escapes = transform(
        regexp_extract_all(text, lit(_PERCENT_ESCAPE), 0), normalize_escape
    )
    return when(
        text.contains("%"), interleave(split(text, _PERCENT_ESCAPE), escapes)
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(concat_ws("/", acc, segment))
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?$", "$0/"), lit(2)), "/")
    return (
        when(path == "", "/")
        .when(path.contains("/."), aggregate(segments, lit(""), apply_segment))
        .otherwise(path)
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical URL, or null if the input is not an HTTP or HTTPS URL with a host.

    Removes the scheme, default port, user info, ``www.``, dot segments, unnecessary escaping, fragment and tracking
    parameters. The host is lowercased, an empty path becomes ``/``, and the remaining parameters are sorted.
    """
    url_pattern = r"(?is)^\s*<?http(s?)://(?:[^/?#]*@)?(?:www\.)?([^/?#\s>]+)([^?#\s>]*)\??([^#\s>]*).*"
    tracking_pattern = rf"(?i)^({'|'.join(TRACKING_PARAMETERS)})(=|$)"

    def build_url(parts: Column) -> Column:
        is_https = parts[0] != ""
        host = lower(parts[1])
        path = _remove_dot_segments(parts[2])
        query = parts[3]
        https_host, http_host = (
            regexp_replace(host, rf"\.?(:{port}|:)?$", "") for port in (443, 80)
        )
        params = sort_array(
            F.filter(
                split(query, "&"),
                lambda pair: (pair != "") & ~pair.rlike(tracking_pattern),
            )
        )
        canonical = concat(
            when(is_https, https_host).otherwise(http_host),
            path,
            lit("?"),
            array_join(params, "&"),
        )
        return rtrim(canonical, lit("?"))

    escaped_url = replace(trim(url), lit(" "), lit("%20"))
    parts = split(
        let(
            regexp_replace(escaped_url, url_pattern, "$1 $2 $3 $4"),
            _normalize_percent_encoding,
        ),
        " ",
    )
    return when(escaped_url.rlike(url_pattern), let(parts, build_url))


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null if there is none."""
    return get(
        F.filter(headers, lambda header: lower(header["name"]) == name.lower()), 0
    )["value"]


def _warc_field(name: str) -> Column:
    return nullif(
        trim(regexp_extract("warc_head", rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1)),
        lit(""),
    )


def _parse_http_headers(head: Column) -> Column:
    def parse_header(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        return struct(
            name.alias("name"),
            btrim(substr(line, F.length(name) + 2), lit(" \t")).alias("value"),
        )

    unfolded = regexp_replace(head, r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\s]+:[^\r\n]*)"), 1), parse_header
    )


def _http_head_length(block_prefix: Column) -> Column:
    """Return the byte length of the HTTP head, including the blank line. ``block_prefix`` must contain both."""
    end_offsets = (
        octet_length(substring_index(block_prefix, sep, 1)) + len(sep)
        for sep in ["\n\n", "\n\r\n"]
    )
    return least(*end_offsets)


def parse_records(raw_records: DataFrame, record_column: str = "record") -> DataFrame:
    """Parse uncompressed WARC records, one per row, into the columns expected by ``resolve_revisits``.

    Extracts ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``truncated`` and
    ``payload_digest`` from the WARC header, and ``status``, ``headers`` (``name``, ``value``) and the binary
    ``payload`` from the HTTP message. Missing or malformed fields are null. Records shorter than their declared
    length are marked as truncated. Lines in the HTTP head may end in a bare line feed.
    """
    record = col("record").cast("string")
    # Use byte offsets rather than character offsets, since the payload may be binary.
    warc_head, both_heads = (
        substring_index(record, _BLANK_LINE, count) for count in (1, 2)
    )
    block_start = octet_length(warc_head) + len(_BLANK_LINE)
    block_prefix = concat(
        substring_index(both_heads, _BLANK_LINE, -1), lit(_BLANK_LINE)
    )
    with_offsets = raw_records.select(
        col(record_column).cast("binary").alias("record")
    ).select(
        "record",
        make_valid_utf8(warc_head).alias("warc_head"),
        block_start.alias("block_start"),
        (block_start + _http_head_length(block_prefix)).alias("payload_start"),
    )

    def slice_record(start: Column, end: Column) -> Column:
        length = greatest(least(end, octet_length("record")) - start, lit(0))
        return substring("record", start + 1, length.cast("int"))

    block_end = col("block_start").cast("long") + _warc_field(
        "Content-Length"
    ).try_cast("int")
    http_head = make_valid_utf8(
        slice_record(col("block_start"), col("payload_start")).cast("string")
    )
    is_incomplete = coalesce(block_end > octet_length("record"), lit(True))
    return with_offsets.select(
        _warc_field("WARC-Record-ID").alias("record_id"),
        lower(_warc_field("WARC-Type")).alias("warc_type"),
        _warc_field("WARC-Target-URI").alias("target_uri"),
        regexp_substr(_warc_field("WARC-Date"), lit(_TIMESTAMP_PATTERN))
        .try_cast("timestamp")
        .alias("warc_date"),
        _warc_field("WARC-Profile").alias("profile"),
        (_warc_field("WARC-Truncated").isNotNull() | is_incomplete).alias("truncated"),
        _warc_field("WARC-Payload-Digest").alias("payload_digest"),
        regexp_extract(http_head, r"^HTTP/[\d.]+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_http_headers(http_head).alias("headers"),
        slice_record(col("payload_start"), block_end).alias("payload"),
    )
