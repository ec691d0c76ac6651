"""Convert chat event logs to training text with a loss mask, using only built-in Spark functions.

An event (conv_id, turn, message_id, seq, kind, role, text) belongs to the message at a given `turn` of a conversation.
Events apply in `seq` order: `message`, `edit` and `regenerate` replace the current text, `delta` appends to it, and
`delete` removes the message until a later event replaces it.

A turn is rendered as `### role: text</turn>` followed by a newline. To prevent turn injection, roles and texts are
backslash-escaped at every backslash, the `/` of `</turn>` and each `#` that follows another.

Conversations are split into parts with a fixed number of turns, so very long ones are distributed across tasks.
Nearly all have only part 0. Concatenating the parts in order yields the full conversation text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from litlode.operators.joins import materialize_lookup_table

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURNS_PER_PART = 256
SKEW_THRESHOLD_EVENTS = 1 << 16
_EVENTS_PER_CHUNK = 1024
_OPENING, _SEPARATOR, _CLOSING = "### ", ": ", "</turn>\n"
_CONTROL_CHARACTERS = r"\\|#(?<=##)|/(?<=</)(?=turn>)"
_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "message_id"]


def _merge_sorted_events(events: Column) -> Column:
    """Merge sorted events into one equivalent event (seq, kind, role, text). Partial results can be merged again."""
    last_reset_idx = array_max(
        transform(
            events, lambda event, idx: when(event.kind != "delta", idx).otherwise(0)
        )
    )
    return struct(
        events[0].seq.alias("seq"),
        events[last_reset_idx].kind.alias("kind"),
        try_element_at(array_compact(events.role), lit(-1)).alias("role"),
        array_join(F.slice(events.text, last_reset_idx + 1, size(events)), "").alias(
            "text"
        ),
    )


def reconstruct_messages(
    events_df: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    busy_events: int = SKEW_THRESHOLD_EVENTS,
) -> DataFrame:
    """Reconstruct the final messages (conv_id, part, turn, message_id, role, text) from an unordered event log.

    Texts are shuffled once. Only skewed parts (more than `busy_events` events, detected by counting keys) have their
    messages pre-aggregated in chunks, so that no task collects a long log. Events are deduplicated.
    Ties on `seq` are broken by kind, role and text, and a null `seq` sorts first. Unknown and null kinds are
    ignored. The last non-null role is used, defaulting to an empty string; null text is treated as empty. Null IDs
    and turns are valid grouping keys, and a null turn sorts first, in a null part. Other columns are ignored.
    """
    valid_df = events_df.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        expr(f"turn div {turns_per_part} AS part"),
        "turn",
        "message_id",
        struct("seq", "kind", "role", "text").alias("event"),
    )
    merged_event = _merge_sorted_events(sort_array(collect_set("event"))).alias("event")
    part_counts_df = valid_df.groupBy(struct(*_PART_KEYS).alias("busy")).count()
    skewed_keys_df = materialize_lookup_table(
        part_counts_df.filter(col("count") > busy_events).select("busy")
    )
    if not skewed_keys_df.isEmpty():
        is_skewed = struct(*_PART_KEYS) == col("busy")
        chunk_id = expr(f"event.seq div {_EVENTS_PER_CHUNK} AS stretch")
        chunks_df = (
            valid_df.join(skewed_keys_df, is_skewed, "left_semi")
            .groupBy(*_MESSAGE_KEYS, chunk_id)
            .agg(merged_event)
        )
        valid_df = valid_df.join(skewed_keys_df, is_skewed, "left_anti").union(
            chunks_df.drop("stretch")
        )
    messages_df = (
        valid_df.repartition(*_PART_KEYS)
        .groupBy(*_MESSAGE_KEYS)
        .agg(merged_event)
        .filter("event.kind != 'delete'")
    )
    return messages_df.selectExpr(
        *_MESSAGE_KEYS, "coalesce(event.role, '') AS role", "event.text"
    )


def _escape(text_col: str, pattern: str) -> Column:
    return regexp_replace(coalesce(text_col, lit("")), pattern, r"\\$0")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied to a role or text during rendering."""
    return regexp_replace(text, r"\\(.)", "$1")


def render(
    messages_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render the output of `reconstruct_messages` as one row (conv_id, part, formatted, loss_spans) per part.

    Messages are ordered by turn, then ID. `loss_spans` (start, end) cover exactly the escaped texts of the
    `trained_roles`, as zero-based, end-exclusive code point offsets. Reconstructed messages have no null role or text.
    Other columns are ignored, and empty input yields no rows.
    """
    escaped_role = _escape("role", f"{_CONTROL_CHARACTERS}| (?<={_SEPARATOR})")
    turns_df = messages_df.select(
        *_MESSAGE_KEYS,
        concat(lit(_OPENING), escaped_role, lit(_SEPARATOR)).alias("header"),
        _escape("text", _CONTROL_CHARACTERS).alias("body"),
        col("role").isin(*trained_roles).alias("trained"),
    )
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "message_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(length("header") + length("body") + len(_CLOSING)).over(
        running_window
    ) - len(_CLOSING)
    rendered_turn = struct(
        "end",
        (col("end") - length("body")).alias("start"),
        "trained",
        concat("header", "body", lit(_CLOSING)).alias("text"),
    )
    parts_df = (
        turns_df.withColumn("end", end_offset)
        .groupBy(*_PART_KEYS)
        .agg(sort_array(collect_list(rendered_turn)).alias("turns"))
    )
    return parts_df.selectExpr(
        *_PART_KEYS,
        "array_join(turns.text, '') AS formatted",
        "transform(filter(turns, it -> it.trained), it -> struct(it.start AS start, it.end AS end)) AS loss_spans",
    )


def format_conversations(
    events_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Run `reconstruct_messages`, then `render`. Returns no rows if the log is empty or all messages are deleted."""
    return render(reconstruct_messages(events_df, turns_per_part), trained_roles)


def parse_turns(formatted: Column | str) -> Column:
    """Parse rendered text losslessly back into its turns (role, text)."""

    def parse_turn(turn: Column) -> Column:
        fields = split(substr(turn, lit(len(_OPENING) + 1)), _SEPARATOR, 2)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(array_remove(split(formatted, _CLOSING), ""), parse_turn)


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substr(
                formatted,
                (span.start + 1).cast("int"),
                (span.end - span.start).cast("int"),
            )
        )

    return transform(loss_spans, extract_span)
