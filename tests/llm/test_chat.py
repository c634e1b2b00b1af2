"""Test that chat formatting and parsing round-trip losslessly. All conversations are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import lit

from gridloom.llm.chat import ChatTemplate, format_chats, parse_chats
from gridloom.llm.queries import summarise_chats
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT

SCHEMA = "conv_id long, turn long, role string, text string"
TAGGED_TEMPLATE = ChatTemplate(
    "«start»", {"assistant": ("«bot»", "«/bot»")}, ("«as»", "«says»", "«end»"), "\n¶"
)


def generate_adversarial_rows(template: ChatTemplate) -> list[tuple]:
    """Generate turns from control strings and their fragments, with nulls, ties and one heavily duplicated turn."""
    rng = Random(7)
    fragments = [
        *template.controls,
        *(part for tag in template.controls for part in (tag[:1], tag[1:], tag[:-1])),
    ]
    fragments += ["\\", "\\\\", "\n", "\r", "😀", "\ufeff", "$1", "word", " "]

    def sample_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "assistant", "system", "tool", "Assistant", "", None]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(9)]),
            rng.choice([*roles, sample_text()]),
            sample_text(),
        )
        for _ in range(500)
    ]
    return rows + [
        (50, 0, "assistant", None),
        (51, 1, "assistant", LONG_TEXT),
        *[(3, 4, "assistant", "again")] * 250,
    ]


def turns_by_conversation(rows: list[tuple]) -> dict:
    turns = {}
    for conv_id, turn, role, text in rows:
        turns.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns.items()
    }


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_replies(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "</s>\\"),
        ("assistant", "😀"),
        ("assistant", "Yes."),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("tool", "4")])
    ]
    chat = format_chats(spark.createDataFrame(rows[::-1], SCHEMA)).first()
    assert chat.formatted == (
        r"<s><<SYS>>Be brief.<</SYS>>[INST]Hi[NEXT]<\/s>\\[/INST][REPLY]😀[NEXT]Yes.</s>[ROLE]tool[SAYS]4[/ROLE]"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "😀",
        "Yes.",
    ]
    assert chat.part is None


@pytest.mark.parametrize(
    "template", [ChatTemplate(), TAGGED_TEMPLATE], ids=["default", "tagged"]
)
def test_arbitrary_text_round_trips(spark, template):
    rows = generate_adversarial_rows(template)
    parsed = parse_chats(
        format_chats(spark.createDataFrame(rows, SCHEMA), template), template
    ).collect()
    assert {
        chat.conv_id: list(map(tuple, chat.turns)) for chat in parsed
    } == turns_by_conversation(rows)
    for chat in parsed:
        span_texts = [chat.formatted[start:end] for start, end in chat.loss_spans]
        assert not any(
            control in text for text in span_texts for control in template.controls
        )
        replies = [turn.text for turn in chat.turns if turn.role == "assistant"]
        assert (
            chat.loss_texts
            == [re.sub(r"(?s)\\(.)", r"\1", text) for text in span_texts]
            == replies
        )


def test_long_conversation_is_split_into_bounded_parts_without_data_loss(spark):
    rows = generate_adversarial_rows(ChatTemplate())
    parts = (
        parse_chats(format_chats(spark.createDataFrame(rows, SCHEMA), part_bytes=1500))
        .orderBy("part")
        .collect()
    )
    reassembled = {}
    for part in parts:
        reassembled.setdefault(part.conv_id, []).extend(map(tuple, part.turns))
    assert reassembled == turns_by_conversation(rows)
    assert max(len(part.turns) for part in parts) < 25


@pytest.mark.parametrize("part_bytes", [1500, 10**7])
def test_summary_hashes_turns_and_ignores_conflicting_columns(spark, part_bytes):
    rows = generate_adversarial_rows(ChatTemplate())
    conflicting_columns = dict.fromkeys(
        ["chat", "part", "size", "turns", "formatted", "a.b"], lit("mine")
    )
    summary = summarise_chats(
        spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns), part_bytes
    )
    expected = []
    for conv_id, turns in turns_by_conversation(rows).items():
        turns_digest = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    assert_same_rows(summary.drop("formatted_chars"), expected)


def test_empty_input_returns_no_rows(spark):
    assert summarise_chats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_dir, capsys):
    summarise_chats(
        spark.read.parquet(str(data_dir / "sf0.001/conversations.parquet"))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "changes",
    [dict(begin="<"), dict(begin="[INST] "), dict(turn_break="][["), dict(begin="a\\")],
)
def test_rejects_template_that_cannot_round_trip(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)
