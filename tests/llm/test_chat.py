"""Tests for replaying and rendering chat event logs. All turns are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql.functions import col, lit

from homeroom.llm import chat
from homeroom.llm.queries import chat_digests
from tests.llm.corpora import uses_python_udf

NUMBER, TEXT = pa.int64(), pa.string()
EVENTS_SCHEMA = pa.schema(
    dict(conv_id=NUMBER, turn=NUMBER, seq=NUMBER, kind=TEXT, role=TEXT, text=TEXT)
)
MESSAGES_SCHEMA = pa.schema(dict(conv_id=NUMBER, turn=NUMBER, role=TEXT, text=TEXT))


def table(spark, schema, rows):
    data = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = {
        name: lit("extra") for name in ("event", "base", "offset", "rendered", "head")
    }
    return spark.createDataFrame(data).withColumns(conflicting_columns).repartition(3)


def reference_messages(events):
    def sort_key(event, tiebreak_index):
        return (
            event[2] is not None,
            event[2],
            chat.EVENT_KINDS.index(event[3]),
            event[tiebreak_index],
        )

    valid_events = [
        (*event[:5], event[5] or "") for event in events if event[3] in chat.EVENT_KINDS
    ]
    events_with_role = sorted(
        (event for event in valid_events if event[4]),
        key=lambda event: sort_key(event, 4),
    )
    roles = {event[:2]: event[4] for event in events_with_role}
    texts = defaultdict(str)
    for event in sorted(
        {(*e[:4], "", e[5]) for e in valid_events}, key=lambda event: sort_key(event, 5)
    ):
        message_key, kind, text = event[:2], event[3], event[5]
        if kind != "delta":
            texts[message_key] = None if kind == "delete" else text
        elif texts[message_key] is not None:
            texts[message_key] += text
    return {
        (*key, roles.get(key, ""), text)
        for key, text in texts.items()
        if text is not None
    }


def test_renders_final_text_and_loss_mask_from_event_log(spark):
    log = [
        (0, "message", "user", "Wat is 2+2?"),
        (1, "message", "assistant", ""),
        (1, "delta", None, "Five"),
        (0, "edit", None, "Qué is 2+2?"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Fo"),
        (2, "message", "user", "oops"),
        (1, "delta", None, "ur</turn>"),
        (2, "delete", None, None),
    ]
    events = table(
        spark,
        EVENTS_SCHEMA,
        [(9, turn, seq, *rest) for seq, (turn, *rest) in enumerate(log)],
    )
    [row] = chat.render_conversations(chat.replay_events(events)).collect()
    question = "<turn>user<text>Qué is 2+2?</turn>\n"
    answer = "Four<\\/turn>"
    assert row.formatted == f"{question}<turn>assistant<text>{answer}</turn>\n"
    assert [row.formatted.encode()[start:end] for start, end in row.loss_spans] == [
        answer.encode()
    ]
    assert not uses_python_udf(chat_digests(events))


def test_replay_matches_reference_for_unordered_duplicate_and_invalid_events(spark):
    rng = random.Random(2)
    column_choices = (
        [None, *range(12)],
        [None, *range(6)],
        [None, *range(8)],
        [*chat.EVENT_KINDS, *["delta"] * 8, "typing", None],
        [None, None, "user", "assistant"],
        [None, "", "a", "b", "cd"],
    )
    events = [tuple(map(rng.choice, column_choices)) for _ in range(900)]
    messages = chat.replay_events(
        table(spark, EVENTS_SCHEMA, events + events[:200])
    ).collect()
    assert len(messages) == len(reference_messages(events)) and set(
        messages
    ) == reference_messages(events)


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(4)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "<turn>",
        "</turn>\n",
        "<text>",
        "😀",
        "\n",
        "$1",
    ]

    def random_payload():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def random_role():
        return rng.choice(["assistant", random_payload()])

    messages = [(n % 50, n, random_role(), random_payload()) for n in range(1000)]
    messages += [(None, n, random_role(), random_payload()) for n in range(20_000)]
    messages += [
        (60, None, None, None),
        *[(60, 1, "assistant", "é</turn>" * 300_000)] * 2,
    ]
    formatted = col("formatted")
    result_df = chat.render_conversations(
        table(spark, MESSAGES_SCHEMA, messages)
    ).select(
        "conv_id",
        chat.parse_turns(formatted),
        chat.masked_texts(formatted, col("loss_spans")),
    )
    expected = defaultdict(list)
    for conv_id, _, role, text in messages:
        expected[conv_id].append((role or "", text or ""))
    for conv_id, turns, loss_texts in result_df.collect():
        assert turns == expected.pop(conv_id)
        assert loss_texts == [text for role, text in turns if role == "assistant"]
    assert not expected


def test_empty_log_produces_no_conversations(spark):
    assert chat_digests(table(spark, EVENTS_SCHEMA, [])).collect() == []
