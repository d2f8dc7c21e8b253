"""Reconstruct conversations from event logs and render them for training, entirely in Spark SQL.

A rendered turn is ``<turn><role>user</role>Hello</turn>`` followed by a newline. If a role or text
contains one of those four tags, it is escaped by inserting a backslash after the ``<``, even if
backslashes are already present. Nothing else is changed, so any text round-trips exactly and cannot
inject a turn.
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
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from cellmill.functions.arrays import evaluate_once
from cellmill.llm.documents import text_or_empty
from cellmill.llm.spans import span

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
TURNS_PER_PART = 256

_OPEN = "<turn><role>"
_MIDDLE = "</role>"
_CLOSE = "</turn>\n"
_TAG_SUFFIX_PATTERN = r"(\\*/?(?:turn|role)>)"


def fold_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final ``role`` and ``text`` of each message.

    Each event identifies its message by ``conv_id``, ``turn`` and ``message_id``, and has a
    ``seq``, ``kind``, ``role`` and ``text``. Events are applied in ``seq`` order:

    - ``message`` sets the initial text, and ``delta`` appends to it;
    - ``edit`` replaces it, and ``regenerate`` starts a new attempt that later deltas append to;
    - ``delete`` removes the message and any deltas until a later event sets its text again.

    The latest non-null role is used. Events are aggregated per message, so a long conversation is
    spread across tasks. Events are deduplicated, and those with a null or unknown kind are dropped.
    A null text or role becomes an empty string, a null ``seq`` sorts first, and null is a valid ID.
    Ties on ``seq`` put deltas last, then sort by kind, role and text. Other columns are ignored.
    """
    return _fold_message_events(events)


def _fold_message_events(events: DataFrame, *partition_cols: Column) -> DataFrame:
    """Aggregate events per message.

    Including the input's ``partition_cols`` in the grouping key avoids a shuffle.
    """
    kind = col("kind").cast("string")
    event = struct(
        "seq",
        (kind == DELTA).alias("appends"),
        kind.alias("kind"),
        col("role").cast("string").alias("role"),
        text_or_empty().alias("text"),
    )
    logs = (
        events.filter(kind.isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .groupBy("conv_id", *partition_cols, "turn", "message_id")
        .agg(sort_array(collect_set(event)).alias("log"))
    )
    # Only the last non-delta event and the deltas after it matter, so no text is copied twice.
    reset_indices = transform(
        "log.appends", lambda is_delta, index: when(~is_delta, index)
    )
    active_events = F.slice(
        "log", coalesce(array_max(reset_indices), lit(0)) + 1, size("log")
    )
    role = try_element_at(array_compact("log.role"), lit(-1))
    return logs.filter(active_events[0]["kind"] != DELETE).select(
        "conv_id",
        "turn",
        "message_id",
        coalesce(role, lit("")).alias("role"),
        array_join(active_events["text"], "").alias("text"),
    )


def render_conversations(
    messages: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render messages as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each part covers ``turns_per_part`` turn numbers, which bounds row and task size regardless of
    conversation length. Concatenating the parts in order, nulls last, gives the full conversation.
    ``loss_spans`` are the UTF-8 byte spans of the texts of ``trained_roles``, relative to the part.

    Messages are ordered by ``turn``, nulls last, then by ``message_id``, role and text. Every row
    is rendered as a turn, including duplicates. Null roles and texts are treated as empty, long
    texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    turns = messages.select(
        "conv_id",
        _part_index(turns_per_part).alias("part"),
        "turn",
        "message_id",
        role.isin(*trained_roles).alias("trained"),
        concat(lit(_OPEN), escape_tags(role), lit(_MIDDLE)).alias("head"),
        escape_tags(text_or_empty()).alias("body"),
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "message_id", "head", "body")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn_size = octet_length("head") + octet_length("body") + len(_CLOSE)
    end = col("end")
    rendered = struct(end, concat("head", "body", lit(_CLOSE)).alias("text"))
    loss_span = when(col("trained"), span(end - octet_length("body"), end))
    return (
        turns.withColumn("end", F.sum(turn_size).over(cumulative_window) - len(_CLOSE))
        .groupBy("conv_id", "part")
        .agg(
            array_join(sort_array(collect_list(rendered))["text"], "").alias(
                "formatted"
            ),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )


def format_event_log(
    events: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply ``fold_events`` and then ``render_conversations``, shuffling the texts only once."""
    messages = _fold_message_events(
        _repartition_by_part(events, turns_per_part), _part_index(turns_per_part)
    )
    return render_conversations(messages, trained_roles, turns_per_part)


def assign_message_ids(
    conversations: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and ``text`` with a ``message_id`` unique in its turn.

    Rendering the result with the same ``turns_per_part`` needs no further shuffle.
    """
    turn_window = Window.partitionBy(
        "conv_id", _part_index(turns_per_part), "turn"
    ).orderBy("role", "text")
    messages = conversations.select(
        "conv_id", "turn", "role", text_or_empty().alias("text")
    )
    return _repartition_by_part(messages, turns_per_part).withColumn(
        "message_id", row_number().over(turn_window)
    )


def escape_tags(text: Column) -> Column:
    """Escape any chat template tags in ``text``."""
    return regexp_replace(text, f"<{_TAG_SUFFIX_PATTERN}", r"<\\$1")


def unescape_tags(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_tags``."""
    return regexp_replace(text, rf"<\\{_TAG_SUFFIX_PATTERN}", "<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text into an array of structs with ``role`` and ``text`` fields."""

    def parse_turn(fields: Column) -> Column:
        role = substr(fields[0], lit(len(_OPEN) + 1))
        return struct(
            unescape_tags(role).alias("role"), unescape_tags(fields[1]).alias("text")
        )

    turns = array_remove(split(formatted, _CLOSE), "")
    return transform(transform(turns, lambda turn: split(turn, _MIDDLE, 2)), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(content: Column) -> Column:
        def extract_span(loss_span: Column) -> Column:
            span_bytes = substring(
                content, loss_span["start"] + 1, loss_span["end"] - loss_span["start"]
            )
            return unescape_tags(span_bytes.cast("string"))

        return transform(loss_spans, extract_span)

    return evaluate_once(formatted.cast("binary"), extract_spans)


def find_single_part_conversations(
    df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` and ``part`` of conversations whose turns all fall in one part."""
    return (
        df.select("conv_id", _part_index(turns_per_part).alias("part"))
        .groupBy("conv_id")
        .agg(F.min(struct("part")).alias("first"), F.max(struct("part")).alias("last"))
        .filter(col("first") == col("last"))
        .select("conv_id", "first.part")
    )


def digest_conversations(rendered: DataFrame, single_parts: DataFrame) -> DataFrame:
    """Parse rendered parts and return counts and SHA-256 digests for each conversation.

    Use these to verify that a training set contains the expected turns and loss text. Parts listed
    in ``single_parts``, the output of ``find_single_part_conversations``, are hashed before the
    aggregation shuffle. SHA-256 digests can't be merged, so the texts of all other conversations
    are shuffled and, unlike in rendering, each conversation must fit in a single row.
    """
    formatted = col("formatted")
    lines = transform(
        "read", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    single_parts = single_parts.select("conv_id", "part", lit(True).alias("sole")).hint(
        "shuffle_hash"
    )
    parts = (
        rendered.join(single_parts, ["conv_id", "part"], "left")
        .withColumn("read", parse_turns(formatted))
        .withColumn("turns", array_join(lines, ""))
        .withColumn(
            "loss", array_join(extract_loss_texts(formatted, col("loss_spans")), "")
        )
    )

    def build_shuffle_payload(col_name: str) -> Column:
        content = when(col("sole"), sha2(col_name, 256)).otherwise(col(col_name))
        return struct(isnull("part"), "part", content.alias("content")).alias(col_name)

    def aggregate_digest(col_name: str) -> Column:
        content = array_join(sort_array(collect_list(col_name))["content"], "")
        return when(bool_or("sole"), content).otherwise(sha2(content, 256))

    part_stats = parts.select(
        "conv_id",
        "sole",
        build_shuffle_payload("turns"),
        build_shuffle_payload("loss"),
        size("read").alias("n_turns"),
        length("loss").alias("loss_chars"),
        length(formatted).alias("formatted_chars"),
    )
    return part_stats.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_digest("turns").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        aggregate_digest("loss").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def _part_index(turns_per_part: int) -> Column:
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    return floor(col("turn") / turns_per_part)


def _repartition_by_part(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Repartition by conversation and part. Spark skips the shuffle if the partitioning matches."""
    return df.repartition("conv_id", _part_index(turns_per_part))
