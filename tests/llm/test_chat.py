"""All conversations in these tests are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from evenkeel.errors import InvalidParameter
from evenkeel.llm.chat import (
    ChatTemplate,
    format_conversations,
    masked_text,
    parse_turns,
)
from tests.llm.corpus import with_extra_columns
from tests.support import assert_same_rows, create_df

TURNS_SCHEMA = "conv_id long, turn int, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate(
    "<|go|>",
    {"bot": ("<|bot|>\n", "<|end|>\n")},
    ("<|who|>", "<|done|>"),
    "<|and|>",
    "bot",
)


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_replies(spark):
    rows = [(1, 3, "assistant", "\U0001f600?"), (1, 0, "user", "Hi </s>")]
    rows += [(1, 2, "assistant", "Yes."), (1, 1, "user", "")]
    (row,) = format_conversations(create_df(spark, TURNS_SCHEMA, rows)).collect()
    assert (
        row.formatted
        == "<s>[INST]Hi <\\/s>[MORE][/INST][REPLY]Yes.[MORE]\U0001f600?</s>"
    )
    assert [row.formatted[span.start :][: span.length] for span in row.loss_spans] == [
        "Yes.",
        "\U0001f600?",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CUSTOM_TEMPLATE], ids=["default", "custom"]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    controls = template.control_strings
    fragments = [
        *controls,
        *(part for control in controls for part in (control[0], control[1:])),
        *"\\\\\\\n $1é\U0001f600",
    ]
    roles = [*template.roles, template.trained_role, "tool", "", template.joiner]

    def random_turn():
        return rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    chats = {
        conv_id: [random_turn() for _ in range(rng.randint(1, 8))]
        for conv_id in range(300)
    }
    chats[-1] = [
        *(random_turn() for _ in range(1000)),
        (template.trained_role, "long " * 100_000),
    ]
    rows = [
        (conv_id, turn_no, *turn)
        for conv_id, turns in chats.items()
        for turn_no, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    text = col("formatted")
    spans = col("loss_spans")
    formatted_df = format_conversations(create_df(spark, TURNS_SCHEMA, rows), template)
    replies = {
        conv_id: "".join(
            content for role, content in turns if role == template.trained_role
        )
        for conv_id, turns in chats.items()
    }
    assert_same_rows(
        formatted_df.select(
            "conv_id", parse_turns(text, template), masked_text(text, spans, template)
        ),
        [(conv_id, turns, replies[conv_id]) for conv_id, turns in chats.items()],
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, "assistant", "last"),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (1, None, None),
    ]
    turns_df = with_extra_columns(
        create_df(spark, TURNS_SCHEMA, [(None, *turn) for turn in turns]),
        "turns",
        "formatted",
    )
    expected = "<s>[INST]a[MORE]a[MORE]b[/INST][ROLE][MORE][/ROLE][REPLY]last</s>"
    assert_same_rows(
        format_conversations(turns_df),
        [(None, 0, expected, [(expected.index("last"), 4)])],
    )


def test_splits_long_conversation_without_losing_turns(spark):
    messages = [
        (("user", "assistant")[turn_no % 2], str(turn_no)) for turn_no in range(5000)
    ]
    parts_df = format_conversations(
        create_df(
            spark,
            TURNS_SCHEMA,
            [(1, turn_no, *turn) for turn_no, turn in enumerate(messages)],
        )
    )
    parsed_parts = sorted(
        parts_df.select("part", parse_turns(col("formatted"))).collect()
    )
    assert (
        len(parsed_parts) == 5
        and [tuple(turn) for _, turns in parsed_parts for turn in turns] == messages
    )


def test_parts_split_by_turn_count_and_concatenate_to_full_text(spark, as_if_large):
    turn_numbers = [-5000, -1, -1, 0, 1024, 9000, 9001, None]
    messages = list(
        zip(["user", "tool", "tool", *["assistant"] * 4, "user"], "abcdefgh")
    )
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, turn_no, *turn)
            for conv_id in (None, 1)
            for turn_no, turn in zip(turn_numbers, messages)
        ],
    )
    full_text = "<s>[INST]a[/INST][ROLE]tool[MORE]b[MORE]c[/ROLE][REPLY]d[MORE]e[MORE]f[MORE]g</s>[INST]h[/INST]"
    for turns_per_part, num_parts in [(1024, 1), (3, 3), (1, 8)]:
        rows = format_conversations(turns_df, turns_per_part=turns_per_part).collect()
        for conv_id in (None, 1):
            parts = sorted(row[1:] for row in rows if row.conv_id == conv_id)
            assert [part for part, _, _ in parts] == list(range(num_parts))
            assert "".join(text for _, text, _ in parts) == full_text
            assert [
                text[start:][:length]
                for _, text, spans in parts
                for start, length in spans
            ] == list("defg")


def test_empty_table(spark):
    assert format_conversations(create_df(spark, TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("joiner", ["<s>", "<s>x", "<<x>", "|", "[a\\b]"])
def test_rejects_unparseable_control_strings(joiner):
    with pytest.raises(InvalidParameter):
        ChatTemplate(joiner=joiner)
