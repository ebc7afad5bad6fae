r"""Format conversations as training text with a loss mask, using only native Spark expressions.

The chat template merges consecutive messages from one role into a turn, keeping their boundaries:

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

Markers inside roles and texts are escaped with a backslash after the ``<``, as are markers that
already have backslashes there: ``</turn>`` becomes ``<\/turn>``, which in turn becomes
``<\\/turn>``. Nothing else changes, so the original messages can always be recovered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twofold.llm.texts import text_or_empty

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
_ROWS_PER_FOLD = 64


def escape(text: Column) -> Column:
    """Escape all template markers in ``text``."""
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def _merge_consecutive_roles(messages: Column) -> Column:
    """Merge consecutive sorted messages with the same role into ``role, texts`` structs."""

    def append_boundary(acc: Column, i: Column) -> Column:
        same_role = F.get(messages, i - 1).role == F.get(messages, i).role
        return F.when(same_role, acc).otherwise(F.array_append(acc, i))

    def build_turns(boundaries: Column) -> Column:
        def build_turn(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(boundaries, i - 1), F.lit(0))
            texts = F.slice(messages, start + 1, end - start).text
            return F.struct(
                F.get(messages, start).role.alias("role"), texts.alias("texts")
            )

        return F.transform(boundaries, build_turn)

    def find_boundaries(start: Column) -> Column:
        indices = F.sequence(
            start, F.least(start + _ROWS_PER_FOLD - 1, F.size(messages))
        )
        return F.aggregate(indices, F.array().cast("array<int>"), append_boundary)

    # F.aggregate copies its accumulator at every step. Accumulating only indices, in small chunks,
    # keeps the cost linear.
    starts = F.sequence(F.lit(1), F.size(messages), F.lit(_ROWS_PER_FOLD))
    return F.transform(
        F.array(F.flatten(F.transform(starts, find_boundaries))), build_turns
    )[0]


def _pieces(turn: Column, loss_role: str) -> Column:
    """Render a turn as segments that each lie entirely inside or outside the loss mask."""

    def to_segment(text: Column, in_loss_mask: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(in_loss_mask).alias("loss"))

    body = F.transform(
        turn.texts,
        lambda text: F.array(
            to_segment(F.lit(TEXT_START)),
            to_segment(escape(text), turn.role == loss_role),
        ),
    )
    header = to_segment(F.concat(F.lit(TURN_START), escape(turn.role)))
    return F.concat(
        F.array(header), F.flatten(body), F.array(to_segment(F.lit(TURN_END)))
    )


def _loss_spans(segments: Column) -> Column:
    """Compute the byte spans of the segments in the loss mask with a stride-doubling prefix sum."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - stride)))

    def to_span(segment: Column, stop: Column) -> Column:
        start = stop - F.octet_length(segment.text)
        return F.when(segment.loss, F.struct(start.alias("start"), stop.alias("stop")))

    sizes = F.transform(segments, lambda segment: F.octet_length(segment.text))
    exponents = F.sequence(F.lit(0), F.log2(F.size(segments)).cast("int"))
    return F.array_compact(
        F.zip_with(segments, F.aggregate(exponents, sizes, scan_step), to_span)
    )


def _merge_turns_across_pages(pages_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Remove the turn markers at page boundaries where a turn continues onto the next page.

    Only each page's first and last role are shuffled to the per-conversation task, never its text.
    """
    sort_key = F.struct("row.turn", "row.role")
    window = Window.partitionBy("conv_id").orderBy("page")
    boundaries_df = (
        messages_df.groupBy("conv_id", "page")
        .agg(F.min(sort_key).role.alias("first"), F.max(sort_key).role.alias("last"))
        .withColumn(
            "head", F.lag("last").over(window).eqNullSafe(F.col("first")).cast("int")
        )
        .withColumn(
            "tail", F.lead("first").over(window).eqNullSafe(F.col("last")).cast("int")
        )
    )
    return pages_df.join(boundaries_df, ["conv_id", "page"]).selectExpr(
        *(
            "conv_id",
            "page",
            "slice(pieces, 1 + head, size(pieces) - head - tail) AS pieces",
        ),
        "if(head = 1, pieces[0].text, '') AS open_turn",
    )


def format_conversations(
    df: DataFrame, loss_role: str = "assistant", turns_per_page: int | None = None
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, page, formatted, loss_spans``.

    ``loss_spans`` holds the half-open UTF-8 byte ranges of ``loss_role`` texts in ``formatted``.
    By default each conversation is one output row, page 0. If some are too long for one value, set
    ``turns_per_page``: each range of that many turn numbers is then formatted independently, and
    concatenating the pages reproduces the unpaged text exactly. Paged output also has
    ``open_turn``, the header of a continued turn; prepend it to parse a page on its own.

    Rows are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text
    becomes an empty string, duplicates are kept, and rows with a null ``conv_id`` are dropped.
    Other columns are ignored, and empty input gives empty output.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    page = F.floor(turn / turns_per_page) if turns_per_page else F.lit(0).cast("long")
    message = F.struct(
        turn.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    segments = F.flatten(
        F.transform(
            _merge_consecutive_roles(F.col("rows")), lambda run: _pieces(run, loss_role)
        )
    )
    valid_df = df.filter(F.col("conv_id").isNotNull())
    messages_df = valid_df.select("conv_id", page.alias("page"), message.alias("row"))
    pages_df = (
        messages_df.repartition(
            *(["conv_id", "page"] if turns_per_page else ["conv_id"])
        )
        .groupBy("conv_id", "page")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select("conv_id", "page", segments.alias("pieces"))
    )
    return (
        _merge_turns_across_pages(pages_df, messages_df) if turns_per_page else pages_df
    ).select(
        "conv_id",
        "page",
        F.array_join("pieces.text", "").alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
        *(["open_turn"] if turns_per_page else []),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its ``role, text`` messages, in order."""

    def parse_messages(parts: Column) -> Column:
        role = unescape(F.substr(parts[0], F.lit(len(TURN_START) + 1))).alias("role")
        texts = F.slice(parts, 2, F.size(parts) - 1)
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    turns = F.transform(
        F.split(formatted, TURN_END), lambda turn: F.split(turn, TEXT_START)
    )
    return F.flatten(F.transform(turns, parse_messages))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped texts covered by a formatted conversation's loss mask, in order."""

    def extract_spans(utf8_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(utf8_bytes, span.start + 1, span.stop - span.start)
            return unescape(span_bytes.cast("string"))

        return F.transform(loss_spans, extract_span)

    # Wrap the text in a single-element array so it is cast to binary once rather than per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
