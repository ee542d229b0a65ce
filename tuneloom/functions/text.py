"""Normalization of names, tags and track ids."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    upper,
)

# The streaming service's prefix for track ids, in exports and in playlist additions.
TRACK_URI_PREFIX = "spotify:track:"

# A footnote marker inside a tag, such as "[1]", and the characters that separate tags.
FOOTNOTE_PATTERN = r"\[\d+\]"
TAG_SEPARATORS = ",;"

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_to_null(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITE_SPACE)), lit(""))


def last_word(text: Column | str) -> Column:
    """Return the last whitespace-separated word, or null if there is none."""
    normalized = translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    return nullif(substring_index(trim(normalized), " ", -1), lit(""))


def artist_key(name: Column | str) -> Column:
    """Normalize an artist name into a join key that ignores case and surrounding spaces but preserves accents."""
    return upper(trim(name))


def extract_song_id(uri: Column | str) -> Column:
    """Extract the id from a track URI. Other URI types are returned unchanged."""
    return replace(uri, lit(TRACK_URI_PREFIX), lit(""))


def track_uri(song_id: Column | str) -> Column:
    """Build the streaming service's track URI for a song id."""
    return concat(lit(TRACK_URI_PREFIX), song_id)


def extract_primary_tag(tags: Column | str, separators: str = TAG_SEPARATORS) -> Column:
    """Return the first non-blank tag, lowercased and without footnote markers, or null if there is none."""
    if not separators:
        raise ValueError("At least one tag separator is needed.")
    escaped_separators = re.escape(separators)
    cleaned = lower(regexp_replace(tags, FOOTNOTE_PATTERN, ""))
    return strip_to_null(
        regexp_extract(
            cleaned, f"[^{escaped_separators}{WHITE_SPACE}][^{escaped_separators}]*", 0
        )
    )
