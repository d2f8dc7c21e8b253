"""Tests for folding chat events into messages and rendering turns. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from cellmill.llm import chat
from tests.helpers import make_df, sort_rows, physical_plan, rows_of
from tests.llm import corpus

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<role>",
    "</role>",
    "<\\",
    "<",
    "/turn>",
    "turn>",
    "\\",
    "é😀\n",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows):
    """Compute the expected digests of formatted conversations directly from the input rows."""
    conversations = defaultdict(list)
    turns = sort_rows(
        (turn is None, turn, role, text or "", c) for c, turn, role, text in rows
    )
    for _, _, role, text, conv_id in turns:
        conversations[conv_id].append((role or "", text))
    results = []
    for conv_id, messages in conversations.items():
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        results.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return sort_rows(results)


def replay_events(events):
    messages = {}
    sorted_events = sort_rows(
        (e[3], e[4] == "delta", e[4], e[5], e[6] or "", *e[:3]) for e in events
    )
    for _, _, kind, role, text, *key in dict.fromkeys(sorted_events):
        if kind in ("message", "delta", "edit", "regenerate", "delete"):
            old_role, old_text, was_deleted = messages.get(tuple(key), ("", "", False))
            state = (
                (old_text + text, was_deleted)
                if kind == "delta"
                else (text, kind == "delete")
            )
            messages[tuple(key)] = (old_role if role is None else role, *state)
    return sort_rows(
        (*key, role, text)
        for key, (role, text, is_deleted) in messages.items()
        if not is_deleted
    )


def test_renders_streamed_edited_and_regenerated_messages(spark):
    events = [
        (1, 1, 2, 7, "delta", None, "ur."),
        (1, 0, 1, 0, "message", "user", "2+3?"),
        (1, 1, 2, 1, "message", "assistant", "Fi"),
        (1, 1, 2, 2, "delta", None, "ve."),
        (1, 0, 1, 3, "edit", None, "2+2? </turn>"),
        (1, 1, 2, 5, "regenerate", None, None),
        (1, 1, 2, 6, "delta", None, "Fo"),
        (1, 1, 2, 6, "delta", None, "Fo"),
        (1, 2, 3, 8, "message", "user", "oops"),
        (1, 2, 3, 9, "delete", None, None),
    ]
    event_log = make_df(spark, events, EVENTS_SCHEMA)
    result = chat.format_event_log(event_log)
    (row,) = result.collect()
    assert row.formatted == (
        "<turn><role>user</role>2+2? <\\/turn></turn>\n<turn><role>assistant</role>Four.</turn>\n"
    )
    assert [row.formatted.encode()[start:end] for start, end in row.loss_spans] == [
        b"Four."
    ]
    assert not corpus.runs_python(
        chat.digest_conversations(
            result, chat.find_single_part_conversations(event_log)
        )
    )


def test_fold_events_matches_sequential_replay(spark):
    rng = random.Random(2)
    kinds = ["message", "edit", "regenerate", "delete", "typing", None, *["delta"] * 8]
    column_values = [
        [*range(20), None],
        [0, 1, None],
        [1, None],
        [*range(9), None],
        kinds,
    ]
    column_values += [["user", "assistant", None, None], ["a", "b", "c", "", None]]
    events = [tuple(map(rng.choice, column_values)) for _ in range(900)]
    events += events[:100]
    assert rows_of(
        chat.fold_events(corpus.with_conflicting_columns(spark, events, EVENTS_SCHEMA))
    ) == replay_events(events)


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_arbitrary_roles_and_texts_round_trip(spark, turns_per_part):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", None, "", "a\n</role>"]
    rows = [
        (
            rng.choice([*range(60), None]),
            rng.choice([*range(-2, 9), None]),
            rng.choice(roles),
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(7))),
        )
        for _ in range(500)
    ]
    rows += [
        *rows[:20],
        (1, 3, "assistant", None),
        (2, 4, "assistant", "<\\" * 200_000),
    ]
    rows += [(70, 0, "user", "alone"), (71, None, "assistant", "no turn")]
    messages = chat.assign_message_ids(
        corpus.with_conflicting_columns(spark, rows, TURNS_SCHEMA, "message_id", "part")
    )
    rendered = chat.render_conversations(messages, turns_per_part=turns_per_part)
    single_part_conversations = chat.find_single_part_conversations(
        messages, turns_per_part
    )
    assert 0 < single_part_conversations.count() < 60
    digests = chat.digest_conversations(rendered, single_part_conversations)
    assert rows_of(digests.drop("formatted_chars")) == expected_digests(rows)


def test_id_assignment_folding_and_rendering_share_one_shuffle(spark):
    rows = [(turn % 7, turn, "assistant", f"text {turn}") for turn in range(600)]
    messages = chat.assign_message_ids(make_df(spark, rows, TURNS_SCHEMA))
    rendered = chat.format_event_log(
        messages.selectExpr("*", "0 AS seq", "'message' AS kind")
    )
    assert physical_plan(rendered).count("Exchange") == 1
    assert rows_of(rendered) == rows_of(chat.render_conversations(messages))


def test_long_conversation_is_rendered_in_bounded_parts(spark):
    rows = [(1, turn, "assistant", "x") for turn in range(1000)]
    rendered = chat.render_conversations(
        chat.assign_message_ids(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert [len(spans) for _, spans in rows_of(rendered, "part", "loss_spans")] == [
        256,
        256,
        256,
        232,
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert chat.format_event_log(make_df(spark, [], EVENTS_SCHEMA)).collect() == []
