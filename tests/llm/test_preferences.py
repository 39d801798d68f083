"""Tests for preference pair formatting. All chat messages are synthetic."""

import random
from hashlib import md5

import pytest

from tallyloom.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preferences,
    join_parts,
)
from tallyloom.llm.tables import store
from tests.llm.support import assert_no_python_udfs, make_documents_df

SCHEMA = "conv_id long, turn long, role string, text string, side string"
SIMPLE_TEMPLATE = ChatTemplate(header="%s:", ending=".", gap=" ", learnt_role="A")


def make_conversation(conv_id, *messages):
    return [
        (conv_id, turn, *message.split(":")) for turn, message in enumerate(messages)
    ]


def collect_formatted_preferences(spark, chosen, rejected, **options):
    rows_by_side = {
        "chosen": chosen,
        "rejected": rejected,
        "neither": chosen[:1],
        None: rejected[:1],
    }
    messages = make_documents_df(
        spark,
        [(*row, side) for side, rows in rows_by_side.items() for row in rows],
        SCHEMA,
    )
    return sorted(store(format_preferences(messages, **options)).collect())


def extract_loss_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_default_template_is_chatml(spark, stored_plans):
    prompt = ["system:Be brief", "user:2+2?"]
    (row,) = collect_formatted_preferences(
        spark,
        make_conversation(1, *prompt, "assistant:4"),
        make_conversation(1, *prompt, "assistant:5"),
    )
    assert (
        row.prompt
        == "<|im_start|>system\nBe brief<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert row.chosen == "<|im_start|>assistant\n4<|im_end|>\n"
    assert (extract_loss_spans(row, "chosen"), extract_loss_spans(row, "rejected")) == (
        ["4<|im_end|>"],
        ["5<|im_end|>"],
    )
    assert_no_python_udfs(stored_plans)


def test_prompt_is_longest_common_message_prefix(spark):
    pairs = [
        (
            ["U:a", "A:b", "U:😀", "A:yes", "U:😀", "A:same"],
            ["U:a", "A:b", "U:😀", "A:no", "U:😀", "A:same"],
        ),
        (["U:a", "A:b"], ["A:a", "A:b"]),
        (["U:a", "A:b"], ["U:a", "A:b"]),
        (["U:a"], ["U:a", "A:b"]),
        (["U:a", "A:b"], []),
    ]
    chosen, rejected = (
        sum((make_conversation(n, *pair[side]) for n, pair in enumerate(pairs)), [])
        for side in (0, 1)
    )
    rows = collect_formatted_preferences(
        spark, chosen, rejected, template=SIMPLE_TEMPLATE
    )
    assert [(row.prompt, row.chosen, row.rejected, row.usable) for row in rows] == [
        ("U:a. A:b. U:😀. ", "A:yes. U:😀. A:same. ", "A:no. U:😀. A:same. ", True),
        ("", "U:a. A:b. ", "A:a. A:b. ", True),
        ("U:a. A:b. ", "", "", False),
        ("U:a. ", "", "A:b. ", False),
        ("", "U:a. A:b. ", "", False),
    ]
    assert [extract_loss_spans(row, "rejected") for row in rows] == [
        ["no.", "same."],
        ["a.", "b."],
        [],
        ["b."],
        [],
    ]
    assert [row.n_prompt_turns for row in rows] == [3, 0, 2, 1, 0]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "x" * 1_000_000
    chosen = [
        (1, 0, None, None),
        (1, 1, "A", long_text),
        (1, 1, "A", long_text),
        (1, None, "A", "last"),
    ]
    rejected = [
        (1, 0, "unknown", ""),
        (1, 1, "A", ""),
        (1, 1, "A", None),
        (None, 0, "A", "of no pair"),
    ]
    (row,) = collect_formatted_preferences(
        spark, chosen, rejected, template=SIMPLE_TEMPLATE
    )
    assert (row.prompt, extract_loss_spans(row, "rejected")) == ("unknown:. ", ["."])
    assert extract_loss_spans(row, "chosen") == [long_text + ".", "last."]


def test_turn_numbers_only_affect_message_order(spark):
    chosen = [(1, 1023, "user", "q"), (1, 1023, "system", "s"), (1, 1024, "A", "yes")]
    rejected = [(1, -5, "system", "s"), (1, 7, "user", "q"), (1, 10**12, "A", "no")]
    (row,) = collect_formatted_preferences(
        spark, chosen, rejected, template=SIMPLE_TEMPLATE
    )
    assert (row.prompt, row.chosen, row.rejected, row.usable) == (
        "system:s. user:q. ",
        "A:yes. ",
        "A:no. ",
        True,
    )


def reference_format(conv_id, sides):
    def sort_key(message):
        turn, role, text = message
        return (
            turn is None,
            turn,
            ["system", "user", "assistant", role].index(role),
            role,
            md5(text.encode()).digest(),
        )

    def render(messages):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )

    def build_loss_mask(messages):
        message_ends = [
            (len(render(messages[: n + 1])) - 1, *message)
            for n, message in enumerate(messages)
        ]
        return [
            (end - len(f"{text}<|im_end|>"), end)
            for end, role, text in message_ends
            if role == "assistant"
        ]

    prompt, (chosen, rejected) = [], (
        [message[1:] for message in sorted(set(side), key=sort_key)] for side in sides
    )
    while chosen and rejected and chosen[0] == rejected[0]:
        prompt = [*prompt, chosen[0]]
        chosen = chosen[1:]
        rejected = rejected[1:]
    sections = (prompt, chosen, rejected)
    masks = (build_loss_mask(chosen), build_loss_mask(rejected))
    return (
        conv_id,
        0,
        1,
        *map(render, sections),
        *masks,
        *map(len, sections),
        all(masks),
    )


@pytest.mark.parametrize("messages_per_part", [1024, 3])
def test_random_pairs_match_reference_after_split_and_join(spark, messages_per_part):
    rng = random.Random(1)
    roles = ["system", "user", "assistant", "assistant", "tool", "critic"]

    def generate_messages(turns):
        return [
            tuple(map(rng.choice, (turns, roles, ["", "a", "😀b"])))
            for _ in range(rng.randrange(9))
        ]

    prompts = [[(0, "user", "hello"), *generate_messages(range(5))] for _ in range(150)]
    pairs = [
        [prompt + generate_messages([4, 5, 6, 2000, None]) for _ in range(2)]
        for prompt in prompts
    ]
    sides = [
        (n, name, side)
        for n, pair in enumerate(pairs)
        for name, side in zip(SIDES, pair, strict=True)
    ]
    messages = make_documents_df(
        spark,
        [(n, *message, name) for n, name, side in sides for message in side],
        SCHEMA,
    )
    parts = store(format_preferences(messages, messages_per_part=messages_per_part))
    assert sorted(map(tuple, join_parts(parts).collect())) == [
        reference_format(*pair) for pair in enumerate(pairs)
    ]
    assert parts.filter(
        f"usable AND n_parts > 1 OR n_prompt_turns + n_chosen_turns > {messages_per_part}"
    ).isEmpty()


@pytest.mark.parametrize("fork", [20, 25])
def test_concatenated_parts_match_unsplit_conversation(spark, fork):
    chosen = make_conversation(1, *(f"{'UA'[n % 2]}:{n}" for n in range(50)))
    rejected = [
        (1, turn, role, "other" if turn == fork else text)
        for _, turn, role, text in chosen
    ]
    (unsplit,) = collect_formatted_preferences(
        spark, chosen, rejected, template=SIMPLE_TEMPLATE
    )
    parts = collect_formatted_preferences(
        spark, chosen, rejected, template=SIMPLE_TEMPLATE, messages_per_part=10
    )
    assert (
        unsplit.usable
        and [(part.n_parts, part.usable) for part in parts] == [(5, False)] * 5
    )
    assert all(
        "".join(part[name] for part in parts) == unsplit[name]
        for name in ("prompt", "chosen", "rejected")
    )
    assert sum(
        (extract_loss_spans(part, "chosen") for part in parts), []
    ) == extract_loss_spans(unsplit, "chosen")


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_preferences(spark, [], []) == []
