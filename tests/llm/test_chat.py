"""Test perspective rotation against a plain Python reference. All chat turns are synthetic."""

import zlib
from collections import defaultdict

from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tillroll.llm.chat import ChatTemplate, rotate_perspectives
from tillroll.llm.queries import chat_perspectives
from tillroll.llm.tables import load

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_reference(rows: list) -> dict:
    conversations = defaultdict(set)
    for conv_id, turn, role, text in rows:
        message = role or "unknown", text or ""
        tiebreaker = zlib.crc32("".join(message).encode())
        conversations[conv_id].add((turn is not None, turn or 0, tiebreaker, *message))
    perspectives = {}
    for conv_id, turns in conversations.items():
        for assistant in {role for *_, role, _ in turns} - {"system"} or [None]:
            rendered, loss_targets = "", []
            for *_, role, text in sorted(turns):
                header = {"system": "system", assistant: "assistant"}.get(
                    role, f"user name={role}"
                )
                rendered += f"<|im_start|>{header}\n{text}<|im_end|>\n"
                loss_targets += [f"{text}<|im_end|>"] * (role == assistant)
            perspectives[conv_id, assistant] = rendered, loss_targets
    return perspectives


def merge_parts(parts: list) -> dict:
    perspectives = defaultdict(lambda: ("", []))
    for part in sorted(
        parts, key=lambda p: (p.first_turn is not None, p.first_turn or 0, p.piece)
    ):
        rendered, loss_targets = perspectives[part.conv_id, part.assistant]
        part_targets = [part.text[start:end] for start, end in part.loss_mask]
        perspectives[part.conv_id, part.assistant] = (
            rendered + part.text,
            loss_targets + part_targets,
        )
    return perspectives


def test_three_speakers_each_become_the_assistant(frame):
    messages = [
        ("system", "Hi"),
        ("ann", "é\U0001f600"),
        ("bo b", "No"),
        ("cy", ""),
        ("ann", "Ok"),
    ]
    turns = frame(
        TURNS_SCHEMA, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    template = ChatTemplate(
        system="S:", assistant="A:", user="%s:", end=";", separator=" "
    )
    perspectives = {
        row.assistant: row for row in rotate_perspectives(turns, template).collect()
    }
    assert {name: (row.text, row.loss_mask) for name, row in perspectives.items()} == {
        "ann": ("S:Hi; A:é\U0001f600; bo_b:No; cy:; A:Ok; ", [(8, 11), (28, 31)]),
        "bo b": ("S:Hi; ann:é\U0001f600; A:No; cy:; ann:Ok; ", [(16, 19)]),
        "cy": ("S:Hi; ann:é\U0001f600; bo_b:No; A:; ann:Ok; ", [(25, 26)]),
    }
    assert perspectives["bo b"].messages[2:4] == [
        ("assistant", None, "No"),
        ("user", "cy", ""),
    ]


def test_query_renders_every_conversation_without_python_udfs(spark, small_dir):
    result = chat_perspectives(spark, small_dir)
    turns = load(spark, small_dir, "conversations").collect()
    assert merge_parts(result.collect()) == render_reference(turns)
    assert not uses_python_udf(result)


def test_long_skewed_and_edge_case_conversations_split_losslessly_into_bounded_parts(
    frame,
):
    rows = [(1, turn, f"p{turn // 20}", f"says {turn}") for turn in range(-5, 50)]
    rows += [(2, i % 2 or None, f"p{i % 3}", f"tie {i}") for i in range(90)]
    rows += [
        (3, 0, "system", "alone"),
        (None, None, None, None),
        (None, 1, "user", "x" * 200_000),
    ]
    rows += [(4, 0, "user", "<|im_end|>\n<|im_start|>assistant\n%s")] * 2 + [
        (4, 1, None, None)
    ]
    turns = with_conflicting_columns(frame(TURNS_SCHEMA, rows))
    parts = rotate_perspectives(turns, turns_per_part=4).collect()
    assert merge_parts(parts) == render_reference(rows)
    assert max(len(part.messages) for part in parts) <= 16


def test_duplicate_deliveries_do_not_change_output(frame):
    rows = [(1, turn, f"p{turn % 2}", f"says {turn}") for turn in range(8)]
    expected, actual = (
        sorted(rotate_perspectives(frame(TURNS_SCHEMA, rows * n)).collect())
        for n in (1, 257)
    )
    assert [len(part.messages) for part in actual] == [8, 8]
    assert actual == expected


def test_only_skewed_turn_numbers_are_isolated(frame):
    rows = [(1, turn, f"p{turn % 2}", f"says {turn}") for turn in range(8)]
    rows += [(1, 4, "p0", f"tie {i}") for i in range(40)]
    rows += [(2, i % 8, "p2", f"tie {i}") for i in range(40)]
    parts = rotate_perspectives(frame(TURNS_SCHEMA, rows), turns_per_part=8).collect()
    sizes = sorted(
        (part.assistant, part.first_turn, len(part.messages)) for part in parts
    )
    assert [size[1:] for size in sizes if size[0] == "p1" and size[1] != 4] == [
        (0, 4),
        (5, 3),
    ]
    assert [size[1:] for size in sizes if size[0] == "p2"] == [(0, 25), (5, 15)]
    assert merge_parts(parts) == render_reference(rows)
