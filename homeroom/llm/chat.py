r"""Convert chat event logs to training text with a loss mask, using only built-in Spark functions.

A log has the columns ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``. ``turn``
identifies an event's message and orders the messages; ``seq`` orders the events.

    message     starts a message with a role and initial text
    delta       appends streamed text
    edit        replaces the text
    regenerate  discards the text and starts a new attempt with the event's text
    delete      deletes the message, unless a later event replaces its text

A message is rendered as ``<turn>role<text>content</turn>`` plus a newline. Control tokens inside a
role or content are escaped with a backslash after the bracket, as in ``<\/turn>``, even if they
already have backslashes. This prevents turn injection and keeps the escaping lossless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from homeroom.llm.batches import sanitize_text

# Event kinds, in the order they are applied when sequence numbers tie.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

OPEN_TURN = "<turn>"
OPEN_TEXT = "<text>"
CLOSE_TURN = "</turn>\n"
CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"

TRAINED_ROLES = ("assistant",)


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log into each message's final ``conv_id``, ``turn``, ``role`` and ``text``.

    The text is the latest non-delta event's text plus all later deltas. The role is the latest
    non-null role. A log already partitioned by conversation needs no shuffle. Any other log is
    shuffled by conversation and turn, which also spreads a huge conversation across partitions.
    Superseded events are filtered out before aggregation, so only final fragments are collected.

    Events are deduplicated. Ties in ``seq`` are broken by ``EVENT_KINDS`` and then by text, and a
    null ``seq`` sorts first. Null text and missing roles become empty strings. Events of a null or
    unknown kind are ignored. A null ``conv_id`` or ``turn`` is a valid grouping key.
    """
    precedence = array_position(lit(list(EVENT_KINDS)), col("kind")).alias("precedence")
    valid_events = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        "turn",
        "seq",
        precedence,
        sanitize_text("text").alias("text"),
        "kind",
        "role",
    )
    turn_window = Window.partitionBy("conv_id", "turn").orderBy(
        "seq", "precedence", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version = count_if(col("kind") != "delta")
    role_event = when(col("role").isNotNull(), struct("seq", "precedence", "role"))
    fragments = sort_array(collect_set(struct("seq", "precedence", "text")))["text"]
    is_deleted = bool_or(col("kind") == "delete")
    return (
        valid_events.withColumn(
            "current", version.over(running_window) == version.over(full_window)
        )
        .withColumn("role", sanitize_text(F.max(role_event).over(full_window)["role"]))
        .filter("current")
        .groupBy("conv_id", "turn", "role")
        .agg(array_join(fragments, "").alias("text"), is_deleted.alias("deleted"))
        .filter(~col("deleted"))
        .drop("deleted")
    )


def render_turns(
    messages: DataFrame, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Render each message, returning ``conv_id``, ``turn``, ``rendered`` and ``loss_span``.

    For trained roles, the span holds the content's ``start`` and ``end`` as UTF-8 byte offsets into
    ``rendered``; otherwise it is null. Null roles and texts become empty strings. There is no
    shuffle or aggregation, so this also suits conversations too long to fit in a single value.
    """
    header = concat(lit(OPEN_TURN), escape(sanitize_text("role")), lit(OPEN_TEXT))
    turns = messages.select(
        "conv_id",
        "turn",
        header.alias("head"),
        escape(sanitize_text("text")).alias("content"),
        col("role").isin(*trained_roles).alias("trained"),
    )
    start = octet_length("head").cast("long")
    return turns.select(
        "conv_id",
        "turn",
        concat("head", "content", lit(CLOSE_TURN)).alias("rendered"),
        when(turns.trained, _span(start, start + octet_length("content"))).alias(
            "loss_span"
        ),
    )


def render_conversations(
    messages: DataFrame, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Return each conversation's ``conv_id``, ``formatted`` text and ``loss_spans`` in UTF-8 bytes.

    Messages are ordered by ``turn``, nulls first, and then by rendered text. Duplicate rows are
    kept. A task buffers no more data for a conversation than its output value.
    """
    conv_window = Window.partitionBy("conv_id").orderBy("turn", "rendered")
    size = octet_length("rendered")
    preceding_bytes = (
        F.sum(size).over(conv_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    turns = render_turns(messages, trained_roles).withColumn("offset", preceding_bytes)
    offset = col("offset")
    turn_span = col("loss_span")
    span = when(
        turn_span.isNotNull(), _span(offset + turn_span.start, offset + turn_span.end)
    )
    rendered_turns = sort_array(collect_list(struct("offset", "rendered")))["rendered"]
    spans = sort_array(collect_list(span))
    return turns.groupBy("conv_id").agg(
        array_join(rendered_turns, "").alias("formatted"), spans.alias("loss_spans")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def to_turn_struct(parts: Column) -> Column:
        role = substr(parts[0], lit(len(OPEN_TURN) + 1))
        return struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    turns = array_remove(split(formatted, CLOSE_TURN), "")
    return transform(
        transform(turns, lambda turn: split(turn, OPEN_TEXT)), to_turn_struct
    )


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""

    def extract_span(data: Column, span: Column) -> Column:
        start = (span.start + 1).cast("int")
        size = (span.end - span.start).cast("int")
        return unescape(substring(data, start, size).cast("string"))

    def extract_spans(data: Column) -> Column:
        return transform(loss_spans, lambda span: extract_span(data, span))

    return _let_bind(formatted.cast("binary"), extract_spans)


def escape(text: Column) -> Column:
    """Escape control tokens by inserting a backslash after the opening bracket."""
    return regexp_replace(text, "<" + CONTROL_TOKEN_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Restore control tokens escaped by ``escape``."""
    return regexp_replace(text, r"<\\" + CONTROL_TOKEN_LOOKAHEAD, "<")


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a loop."""
    return transform(array(value), func)[0]
