"""Strict JSON parsing and JSON serialization of id lists."""

import json
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    schema_of_variant,
    size,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4()


def _build_sentinel_value(data_type: DataType) -> object:
    """Build a ``data_type`` value with the sentinel in its first leaf field, which must be a string or numeric."""
    if isinstance(data_type, ArrayType):
        return [_build_sentinel_value(data_type.elementType)]
    if isinstance(data_type, StructType):
        return {data_type[0].name: _build_sentinel_value(data_type[0].dataType)}
    return (
        _END_SENTINEL.hex
        if isinstance(data_type, StringType)
        else _END_SENTINEL.int % 2**31
    )


def _matches_sentinel(value: Column, sentinel: object) -> Column:
    if isinstance(sentinel, list):
        return _matches_sentinel(get(value, 0), sentinel[0])
    if isinstance(sentinel, dict):
        [(field, nested_sentinel)] = sentinel.items()
        return _matches_sentinel(value[field], nested_sentinel)
    return value == sentinel


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column | str, schema: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless the text is a single JSON document of type ``schema``.

    A field of the wrong type becomes null without affecting other fields. On its own, ``from_json`` ignores
    trailing text and accepts an object in place of an array. To reject both, the text is parsed as the first
    element of a two-element array whose second element, a random sentinel that the input cannot forge, must also
    parse. The single-row explode prevents Catalyst from inlining the parse into every downstream filter and
    projection.
    """
    sentinel = _build_sentinel_value(DataType.fromDDL(schema))
    wrapped_json = concat(lit("["), text, lit(f"\n,{json.dumps(sentinel)}]"))
    parsed_df = df.withColumn(
        output_col,
        explode(
            array(from_json(wrapped_json, f"ARRAY<{schema}>", _STRICT_JSON_OPTIONS))
        ),
    )
    return parsed_df.withColumn(
        output_col,
        when(
            (size(output_col) == 2) & _matches_sentinel(get(output_col, 1), sentinel),
            get(output_col, 0),
        ),
    )


def parse_json_elements(json_strings: Column | str, schema: str) -> Column:
    """Parse each element of an array of JSON strings. Non-object elements yield all-null fields."""
    return transform(json_strings, lambda element: from_json(element, schema))


def is_json_string_array(text: Column | str) -> Column:
    """Return whether ``text`` is a JSON array containing only strings or nulls."""
    return schema_of_variant(try_parse_json(text)).isin("ARRAY<STRING>", "ARRAY<VOID>")


def to_indented_json(ids: Column) -> Column:
    """Serialize a string array as JSON with one element per line, indented by four spaces."""

    def format_line(song_id: Column) -> Column:
        singleton_json = to_json(array(song_id))
        return concat(
            lit("    "), substring(singleton_json, 2, length(singleton_json) - 2)
        )

    json_array = concat(
        lit("[\n"), array_join(transform(ids, format_line), ",\n"), lit("\n]")
    )
    return when(size(ids) > 0, json_array).otherwise("[]")
