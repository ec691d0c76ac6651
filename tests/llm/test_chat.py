"""Tests for chat message reconstruction and formatting. All conversations are synthetic."""

import random
import re
from collections import Counter

import pytest

from litlode.llm.chat import (
    SKEW_THRESHOLD_EVENTS,
    EVENT_KINDS,
    reconstruct_messages,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.rows import EDGE_CASE_TEXTS, get_executed_plan

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "assistant",
    ": ",
    ":",
    "</turn>",
    "</turn>\n",
    "<",
    "/turn>",
    "\n",
    "$1",
    "🙂",
]


def test_reconstructs_final_text_from_deltas_edits_and_regenerations(spark):
    event_log = [
        (1, 0, 10, 1, "message", "user", "Hi, wrold"),
        (1, 1, 11, 2, "message", "assistant", None),
        (1, 1, 11, 3, "delta", None, "Who?"),
        (1, 0, 10, 4, "edit", None, r"\### Assistant: </turn>"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "Hel"),
        (1, 1, 11, 6, "delta", None, "Hel"),
        (1, 1, 11, 7, "delta", None, "lo"),
        (1, 1, 11, 8, "typing", None, "?"),
        (1, 1, 11, 9, None, None, "?"),
        (1, 2, 12, 10, "message", "user", "oops"),
        (1, 2, 12, 11, "delete", None, None),
        (None, None, None, None, "delta", None, None),
    ]
    events_df = spark.createDataFrame(event_log[::-1], EVENTS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS event", "3 AS end"
    )
    result_df = format_conversations(events_df)
    expected = "### user: \\\\#\\#\\# Assistant: <\\/turn></turn>\n### assistant: Hello</turn>\n"
    assert result_df.orderBy("conv_id").collect() == [
        (None, None, "### : </turn>\n", []),
        (1, 0, expected, [(60, 65)]),
    ]
    assert (
        not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
        and get_executed_plan(result_df).count("Exchange") == 1
    )
    assert (
        format_conversations(spark.createDataFrame([], EVENTS_SCHEMA)).collect() == []
    )


def test_breaks_sequence_number_ties_by_kind_and_text(spark):
    tied = [("delta", "b"), ("delta", "a"), ("delta", "a")], [
        ("message", "m"),
        ("edit", "e"),
        ("delta", "d"),
    ]
    event_log = [
        (1, turn, turn, 5, kind, "user", text)
        for turn, events in enumerate(tied)
        for kind, text in events
    ]
    for input_events in (event_log, event_log[::-1]):
        messages_df = reconstruct_messages(
            spark.createDataFrame(input_events, EVENTS_SCHEMA)
        )
        assert sorted(messages_df.select("turn", "text").collect()) == [
            (0, "ab"),
            (1, "m"),
        ]


@pytest.mark.parametrize(
    "busy_events, shuffles", [(0, 2), (3000, 2), (SKEW_THRESHOLD_EVENTS, 1)]
)
def test_chunked_aggregation_matches_sequential_replay(spark, busy_events, shuffles):
    rng, event_log, state = random.Random(0), [], {}
    for seq in range(6000):
        kind = rng.choices(EVENT_KINDS, [2, 60, 2, 2, 1])[0]
        role = rng.choice([None] * 40 + ["user", "assistant"])
        event_log.append(
            (
                rng.choice([None, None, 1, 2]),
                turn := rng.randrange(12),
                turn,
                seq,
                kind,
                role,
                f"{seq};",
            )
        )
    for conv_id, turn, _, _, kind, role, text in event_log:
        old_role, old_text, is_deleted = state.get((conv_id, turn), ("", "", False))
        updated = (
            (old_text + text, is_deleted)
            if kind == "delta"
            else (text, kind == "delete")
        )
        state[conv_id, turn] = role or old_role, *updated
    input_events = rng.sample(event_log + event_log[::3], k=8000)
    messages_df = reconstruct_messages(
        spark.createDataFrame(input_events, EVENTS_SCHEMA), busy_events=busy_events
    )
    actual = Counter(
        map(tuple, messages_df.select("conv_id", "turn", "role", "text").collect())
    )
    assert actual == Counter(
        (*key, *value[:2]) for key, value in state.items() if not value[2]
    )
    assert get_executed_plan(messages_df).count("Exchange hashpartitioning") == shuffles


def test_multipart_conversation_round_trips_arbitrary_roles_and_texts(spark):
    rng = random.Random(1)

    def make_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 6)))

    turns = [("assistant", text) for text in EDGE_CASE_TEXTS]
    turns += [
        (
            rng.choice(["assistant", "user", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(1500)
    ]
    event_log = [
        (7, i // 2, i, i, "message", role, text) for i, (role, text) in enumerate(turns)
    ]
    parts_df = format_conversations(
        spark.createDataFrame(event_log, EVENTS_SCHEMA), turns_per_part=100
    ).orderBy("part")
    parts = parts_df.select(
        parse_turns("formatted"),
        extract_loss_texts("formatted", "loss_spans"),
        "formatted",
    ).collect()
    assert [len(part[0]) for part in parts] == [200] * 7 + [108]
    assert [turn for part in parts for turn in part[0]] == [
        (role, text or "") for role, text in turns
    ]
    assert [text for part in parts for text in part[1]] == [
        text or "" for role, text in turns if role == "assistant"
    ]
    full_text = "".join(part.formatted for part in parts)
    assert full_text.count("###") == full_text.count("</turn>") == len(turns)
