"""Apply a chat template to multimodal conversations for training, using column expressions.

Each turn is rendered as ``<|turn|>role<|content|>parts<|end|>`` plus a newline. Visitors render its parts in order:
text is kept with control strings escaped, while images, audio and documents become placeholders
whose URI and expanded token count are recorded alongside the text.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tuneloom.llm.documents import broadcast_if_small
from tuneloom.llm.expressions import total
from tuneloom.operators.ranking import with_row_number
from tuneloom.runtime import enable_skew_splits

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>\n"
# The prefix shared by this template's special tokens, plus the special tokens of other common templates.
CONTROL_STRINGS = ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>", "</SYS>"]

MAX_TURNS = 2048


def _control_prefix_pattern(backslashes: str) -> str:
    return "|".join(
        f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )


def escape(text: Column) -> Column:
    """Insert a backslash after the first character of each control string, including already escaped ones."""
    return regexp_replace(text, _control_prefix_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text exactly."""
    return regexp_replace(text, "(" + _control_prefix_pattern(r"\\++") + r")\\", "$1")


class PartVisitor(ABC):
    """Base visitor with one expression per content part type. ``visit`` dispatches on the type in each row."""

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "text", self.text(part))
            .when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.unknown(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...

    @abstractmethod
    def unknown(self, part: Column) -> Column: ...


class PartRenderer(PartVisitor):
    """Renders a content part as escaped text or a placeholder token."""

    def text(self, part: Column) -> Column:
        return escape(part["text"])

    def image(self, part: Column) -> Column:
        return lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return lit("<|document|>")

    def unknown(self, part: Column) -> Column:
        return lit("<|attachment|>")


def _count_units(amount: Column, unit_size: float) -> Column:
    """Return ``ceil(amount / unit_size)``, or 1 if the amount is null, non-positive, non-finite or at least 2**31."""
    return when(
        (amount > 0) & (amount < 2.0**31), ceil(amount / unit_size)
    ).otherwise(1)


@dataclass(frozen=True)
class TokenCost(PartVisitor):
    """Computes a content part's expanded token count. For text, this is an estimate based on byte length."""

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return ceil(octet_length(part["text"]) / self.bytes_per_token)

    def image(self, part: Column) -> Column:
        return _count_units(part["width"], self.patch_pixels) * _count_units(
            part["height"], self.patch_pixels
        )

    def audio(self, part: Column) -> Column:
        return _count_units(part["seconds"] * self.tokens_per_second, 1)

    def document(self, part: Column) -> Column:
        return _count_units(part["pages"], 1) * self.tokens_per_page

    def unknown(self, part: Column) -> Column:
        return lit(1)


def content_part(**fields: Column) -> Column:
    """Build a content part struct with the ``PART_FIELDS`` schema. Omitted fields are null."""
    return struct(
        *(
            fields.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def text_parts(text: Column) -> Column:
    """Build the parts array for a plain-text turn."""
    return array(content_part(type=lit("text"), text=text))


def _normalize_parts(parts: Column) -> Column:
    """Fill null fields with defaults and merge adjacent text parts so no control string can span a part boundary."""

    def fill_defaults(part: Column) -> Column:
        defaults = {"type": lit("text"), "text": lit("")}
        return content_part(
            **{
                name: coalesce(part[name], defaults.get(name, lit(None)))
                for name in PART_FIELDS
            }
        )

    def merge_or_append(acc: Column, part: Column) -> Column:
        last_part = try_element_at(acc, lit(-1))
        merged_part = last_part.withField(
            "text", concat(last_part["text"], part["text"])
        )
        should_merge = (last_part["type"] == "text") & (part["type"] == "text")
        updated_parts = array_append(F.slice(acc, 1, size(acc) - 1), merged_part)
        return when(should_merge, updated_parts).otherwise(array_append(acc, part))

    empty_parts = F.slice(text_parts(lit("")), 1, 0)
    return coalesce(
        aggregate(
            transform(array_compact(parts), fill_defaults), empty_parts, merge_or_append
        ),
        empty_parts,
    )


def _render_turns(
    turns_df: DataFrame, cost: PartVisitor, trained_roles: Sequence[str]
) -> DataFrame:
    """Render each turn as text and compute the span of each part within it."""
    rendered_df = turns_df.select(
        "conv_id",
        "turn",
        coalesce(col("role").isin(list(trained_roles)), lit(False)).alias("trained"),
        concat(lit(TURN), escape(coalesce("role", lit(""))), lit(CONTENT)).alias(
            "header"
        ),
        _normalize_parts(col("parts")).alias("parts"),
    ).withColumn("pieces", transform("parts", PartRenderer().visit))

    def build_part_span(part: Column, index: Column) -> Column:
        offset = total(transform(F.slice("pieces", 1, index), length))
        return struct(
            (length("header") + offset).alias("start"),
            length(col("pieces")[index]).alias("length"),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            cost.visit(part).cast("long").alias("n_tokens"),
            col("trained"),
        )

    return rendered_df.select(
        "conv_id",
        "turn",
        concat("header", array_join("pieces", ""), lit(END)).alias("text"),
        transform("parts", build_part_span).alias("parts"),
    )


def _turn_order() -> list[Column]:
    return [col("turn").asc_nulls_last(), col("text"), col("parts")]


def _assign_segments(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations longer than ``max_turns`` into numbered segments. All others get segment 0."""
    counts_df = (
        turns_df.groupBy(col("conv_id").alias("long_id"))
        .count()
        .filter(col("count") > max_turns)
    )
    oversized_df = broadcast_if_small(
        counts_df.select("long_id", ceil(col("count") / max_turns).alias("n_segments"))
    )
    single_segment_cols = {
        "segment": lit(0).cast("long"),
        "n_segments": lit(1).cast("long"),
    }
    if oversized_df.isEmpty():
        return turns_df.withColumns(single_segment_cols)
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    numbered_df = with_row_number(
        turns_df.join(oversized_df, join_condition).drop("long_id"),
        ["conv_id"],
        _turn_order(),
        "segment",
    )
    segmented_df = numbered_df.withColumn(
        "segment", expr(f"(segment - 1) DIV {max_turns}")
    )
    return (
        turns_df.join(oversized_df, join_condition, "left_anti")
        .withColumns(single_segment_cols)
        .unionByName(segmented_df)
    )


def format_conversations(
    turns_df: DataFrame,
    *,
    cost: PartVisitor = TokenCost(),
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Apply the chat template to ``(conv_id, turn, role, parts)`` rows, where parts follow the ``PART_FIELDS`` schema.

    Returns one row per conversation. Conversations longer than ``max_turns`` are split into ``n_segments`` rows,
    indexed by ``segment``, so that no task has to collect one in full. Each row has ``n_turns``, the formatted
    ``text``, ``loss_spans`` (``start``, ``length``) covering the text parts of ``trained_roles``, ordered
    ``attachments`` (``type``, ``uri``, ``start``, ``n_tokens``) and ``content_tokens``, the total token cost of all
    parts. Offsets are zero-based and measured in code points.

    Null roles and text are treated as empty, null parts are skipped, a null type defaults to text, and an unknown
    type becomes a one-token attachment. Null turn numbers sort last, ties are broken by role and content, and
    duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError(f"A row must hold at least one turn, got {max_turns}.")
    enable_skew_splits(turns_df.sparkSession)
    segment_keys = ["conv_id", "segment", "n_segments"]
    cumulative_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets_df = (
        _assign_segments(_render_turns(turns_df, cost, trained_roles), max_turns)
        .withColumn(
            "start", F.sum(length("text")).over(cumulative_window) - length("text")
        )
        .withColumn(
            "parts",
            transform(
                "parts",
                lambda part: part.withField("start", part["start"] + col("start")),
            ),
        )
    )
    segments_df = with_offsets_df.groupBy(*segment_keys).agg(
        sort_array(collect_list(struct("start", "text", "parts"))).alias("turns")
    )
    parts = flatten("turns.parts")

    def select_fields(part_array: Column, *field_names: str) -> Column:
        return transform(
            part_array,
            lambda part: struct(*(part[name].alias(name) for name in field_names)),
        )

    loss_parts = F.filter(
        parts,
        lambda part: part["trained"] & (part["type"] == "text") & (part["length"] > 0),
    )
    attachments = F.filter(parts, lambda part: part["type"] != "text")
    return segments_df.select(
        *segment_keys,
        size("turns").cast("long").alias("n_turns"),
        array_join("turns.text", "").alias("text"),
        select_fields(loss_parts, "start", "length").alias("loss_spans"),
        select_fields(attachments, "type", "uri", "start", "n_tokens").alias(
            "attachments"
        ),
        total(parts["n_tokens"]).alias("content_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into turns, each with its unescaped ``role`` and ``texts`` (split on placeholders)."""

    def parse_turn(turn: Column) -> Column:
        content = substring_index(substring_index(turn, CONTENT, -1), END, 1)
        return struct(
            unescape(substring_index(turn, CONTENT, 1)).alias("role"),
            transform(split(content, r"<\|\w+\|>"), unescape).alias("texts"),
        )

    return transform(
        F.filter(split(text, re.escape(TURN)), lambda turn: turn != ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the formatted text covered by ``loss_spans``, unescaped and concatenated without a separator."""
    span_texts = transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")
