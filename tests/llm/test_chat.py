"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest

from feedtally.llm.chat import format_chats, turns_to_events, summarize_formatted_chats
from feedtally.llm.chat_template import FOREIGN_CONTROL_TOKENS, ChatTemplate
from tests.compare import collect_rows
from tests.llm.corpus import make_typed_df, with_conflicting_columns

TEMPLATE = ChatTemplate()
EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)


def extract_messages(formatted_df):
    conversations = {}
    for conv_id, _, text in collect_rows(formatted_df, "conv_id", "part", "formatted"):
        conversations.setdefault(conv_id, []).extend(TEMPLATE.parse(text))
    return conversations


def test_template_escapes_control_tokens_and_round_trips():
    rng = Random(3)
    delimiters = [TEMPLATE.begin, TEMPLATE.separator, TEMPLATE.end]
    fragments = [
        *delimiters,
        *FOREIGN_CONTROL_TOKENS,
        "\\",
        "\\\\",
        "<",
        "<|",
        "|im_end|>",
        "s>",
        "\n",
        "🙂",
        "assistant",
    ]
    for _ in range(2_000):
        messages = [
            tuple("".join(rng.choices(fragments, k=rng.randrange(n))) for n in (2, 6))
            for _ in range(3)
        ]
        formatted, loss_spans = TEMPLATE.render(messages)
        assert list(TEMPLATE.parse(formatted)) == messages
        assert [
            formatted.count(token) for token in (*delimiters, *FOREIGN_CONTROL_TOKENS)
        ] == [3] * 3 + [0] * 8
        loss_texts = [
            TEMPLATE.unescape(formatted[start:end]) for start, end in loss_spans
        ]
        assert loss_texts == [text for role, text in messages if role == "assistant"]


@pytest.mark.parametrize("part_turns", [1, 2, 256])
def test_applies_deltas_edits_and_regenerations_regardless_of_part_size(
    spark, part_turns
):
    event_log = [
        (0, "message", "user", "Hi"),
        (1, "delta", "assistant", "Hel"),
        (1, "delta", None, "lo"),
        (2, "message", "user", "A typo"),
        (3, "message", "assistant", "Abandoned"),
        (4, "message", "user", "Abandoned too"),
        (2, "edit", None, "A question"),
        (3, "message", "assistant", "A poor answer"),
        (3, "regenerate", None, None),
        (3, "delta", None, "No, "),
        (3, "rating", None, "passed over"),
        (3, "delta", None, "no, "),
        (3, "delta", None, "no, "),
    ]
    events = [(1, seq, *event) for seq, event in enumerate(event_log)]
    events += [events[2], events[6], (2, 0, 4, "message", "user", "Untouched")]
    Random(4).shuffle(events)
    assert extract_messages(
        format_chats(make_typed_df(spark, events, EVENTS_SCHEMA), TEMPLATE, part_turns)
    ) == {
        1: [
            ("user", "Hi"),
            ("assistant", "Hello"),
            ("user", "A question"),
            ("assistant", "No, no, no, "),
        ],
        2: [("user", "Untouched")],
    }


def test_formats_and_summarizes_edge_case_turns(spark):
    long_text = "</s>é" * 100_000
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    turns += [
        (None, 0, "assistant", long_text),
        *((3, turn, "assistant", str(turn)) for turn in range(600)),
    ]
    turns_df = with_conflicting_columns(
        make_typed_df(
            spark, turns, "conv_id bigint, turn bigint, role string, text string"
        ),
        "part",
        "kind",
    )
    expected = {
        None: [("assistant", long_text)],
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        3: [("assistant", str(turn)) for turn in range(600)],
    }
    formatted_df = format_chats(turns_to_events(turns_df), TEMPLATE)
    assert extract_messages(formatted_df) == expected
    assert collect_rows(formatted_df, "conv_id", "whole") == [
        (None, True),
        *[(1, False)] * 2,
        *[(3, False)] * 3,
    ]

    def summarize(messages):
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return (
            len(messages),
            full_digest,
            len(loss_text),
            loss_digest,
            len(TEMPLATE.render(messages)[0]),
        )

    assert collect_rows(summarize_formatted_chats(formatted_df, TEMPLATE)) == [
        (conv_id, *summarize(messages)) for conv_id, messages in expected.items()
    ]
    assert (
        summarize_formatted_chats(
            format_chats(turns_to_events(turns_df.limit(0)), TEMPLATE), TEMPLATE
        ).collect()
        == []
    )
