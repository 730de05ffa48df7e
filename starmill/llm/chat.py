"""Format conversations with typed content parts as training text, using only Spark SQL expressions.

A turn is rendered as `<|im_start|>role\\ncontent<|im_end|>\\n`. Text parts are escaped. Each image, audio or document
part becomes a numbered placeholder such as `<|image_2|>` and is recorded with the number of tokens it expands to.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    floor,
    format_string,
    greatest,
    length,
    lit,
    posexplode_outer,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from starmill.llm.expressions import let
from starmill.llm.tasks import text_or_empty

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Every special token starts with `<|`, so escaped text cannot contain one. Roles must also stay on a single line.
_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


class PartVisitor(ABC):
    """Defines one expression per content part type. `visit` combines them to dispatch on the part's type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating a null type as text and an unknown type as a document."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class AttachmentTokenCounter(PartVisitor):
    """Counts the tokens a model's encoder emits for an attachment. Falls back to `unsized` if it has no valid size."""

    patch_pixels: int = 28
    per_second: float = 25.0
    per_page: int = 256
    unsized: int = 256

    def text(self, part: Column) -> Column:
        return lit(None).cast("long")

    def image(self, part: Column) -> Column:
        n_cols, n_rows = (
            ceil(greatest(part[dim], lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self._or_unsized(n_cols * n_rows)

    def audio(self, part: Column) -> Column:
        return self._or_unsized(ceil(part["seconds"] * self.per_second).try_cast("int"))

    def document(self, part: Column) -> Column:
        return self._or_unsized(part["pages"].cast("long") * self.per_page)

    def _or_unsized(self, n_tokens: Column) -> Column:
        return when(n_tokens > 0, n_tokens).otherwise(self.unsized).cast("long")


@dataclass(frozen=True)
class _PartRenderer(PartVisitor):
    """Renders a part as escaped text or as a placeholder containing its attachment `number`."""

    number: Column

    def text(self, part: Column) -> Column:
        return _escape(text_or_empty(part["text"]), _TEXT_ESCAPES)

    def image(self, part: Column) -> Column:
        return format_string("<|image_%d|>", self.number)

    def audio(self, part: Column) -> Column:
        return format_string("<|audio_%d|>", self.number)

    def document(self, part: Column) -> Column:
        return format_string("<|document_%d|>", self.number)


def to_text_parts(text: Column | str) -> Column:
    """Wrap plain text in a content array with a single text part."""
    return array(struct(lit("text"), text, *[lit(None)] * 5)).cast(
        f"array<{PART_SCHEMA}>"
    )


def format_chats(
    turns: DataFrame,
    content: Column | None = None,
    token_counter: AttachmentTokenCounter = AttachmentTokenCounter(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 4096,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`) rows. `content` is an array of `PART_SCHEMA`, built from `text` by default.

    Returns one row per `conv_id` and `segment`, with:

    * `text`: the formatted turns;
    * `loss_spans`: the zero-based `start` and the `length`, in code points, of each text part from `trained_roles`;
    * `attachments`: each placeholder's `number`, `type`, `uri`, `start` and expanded `n_tokens`, in order;
    * `attachment_tokens`: the total token count of the attachments.

    Segment k starts at turn number k * `turns_per_segment`, so a typical conversation is a single row and a very
    long one is distributed across tasks. Concatenating its segments in order gives the full text.

    Turns with a null number come last, in a null segment. Ties on turn number are broken by role and content, and
    duplicate rows are kept. A null role, text or content is treated as empty, and rows with a null `conv_id` form
    one conversation. Text is never truncated. Other columns are ignored, and an empty input returns no rows.
    """
    group_keys = ["conv_id", "segment"]
    segmented = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_segment).alias("segment"),
        "turn",
        text_or_empty("role").alias("role"),
        (to_text_parts("text") if content is None else content).alias("parts"),
    )
    turn_position = row_number().over(
        Window.partitionBy(*group_keys).orderBy("turn", "role", "parts")
    )
    parts = segmented.withColumn("place", turn_position).select(
        *group_keys,
        "place",
        "role",
        size("parts").alias("n_parts"),
        posexplode_outer("parts").alias("index", "part"),
    )

    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("place", "index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_header = concat(
        lit(TURN_START), _escape(col("role"), _ROLE_ESCAPES), lit("\n")
    )
    rendered_parts = (
        parts.withColumn("n_tokens", token_counter.visit(col("part")))
        .withColumn("number", count("n_tokens").over(running_window))
        .withColumn("body", _PartRenderer(col("number")).visit(col("part")))
        .withColumn("before", when(col("index") > 0, "").otherwise(turn_header))
        .withColumn(
            "after", when(col("index") + 1 < col("n_parts"), "").otherwise(TURN_END)
        )
        .withColumns({"type": col("part.type"), "uri": col("part.uri")})
        .withColumn("piece", concat("before", "body", "after"))
        .withColumn(
            "start",
            F.sum(length("piece")).over(running_window)
            - length("piece")
            + length("before"),
        )
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    is_text = col("n_tokens").isNull()
    is_trained = is_text & col("role").isin(*trained_roles)
    return rendered_parts.groupBy(*group_keys).agg(
        array_join(
            collect_sorted(lit(True), "place", "index", "piece")["piece"], ""
        ).alias("text"),
        collect_sorted(
            is_trained, "start", length("body").cast("long").alias("length")
        ).alias("loss_spans"),
        collect_sorted(~is_text, "number", "type", "uri", "start", "n_tokens").alias(
            "attachments"
        ),
        zeroifnull(F.sum("n_tokens")).alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of (`role`, `text`) structs. Attachments remain placeholders."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substring(turn, len(TURN_START) + 1, length(turn)), "\n", 2)
        return struct(
            _unescape(fields[0]).alias("role"), _unescape(fields[1]).alias("text")
        )

    return transform(array_remove(split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text spans covered by the loss mask.

    Spans are sliced from UTF-32, where their byte offsets are known. UTF-8 would need a scan from the start for each.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        # The decoder strips a leading byte order mark, so prepend one to preserve any BOM in the span itself.
        with_bom = concat(
            lit(BOM_UTF32_BE),
            substring(utf32, 4 * span["start"] + 1, 4 * span["length"]),
        )
        return decode(with_bom, "UTF-32")

    spans = let(
        encode(text, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )
    return _unescape(array_join(spans, ""))


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    for plain, escaped in escapes:
        text = replace(text, lit(plain), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ROLE_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text
