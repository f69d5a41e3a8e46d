"""Chat layout and template tests on synthetic conversations, including turn marker injection."""

import json
import random

from pyspark.sql.functions import col

from shelfwash.llm import chat_template
from shelfwash.llm.chat_layouts import (
    LAYOUTS,
    collect_turns,
    summarize_unknown_schemas,
    with_turns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
ROW_SCHEMA = "conv_id long, turn long, role string, text string, number string"
ASKED = ("user", "Q")
ANSWERED = ("assistant", "A")
BRIEFED = ("system", "S")


def test_detects_layout_from_json_paths(spark):
    speaker_turns = [
        {"from": "human", "value": "Q", "weight": 0},
        {"value": "A", "from": "gpt"},
    ]
    messages = [{"role": "user", "content": "Q"}, {"role": "tool"}, None]
    thread = {"posts": [{"author": {"role": "user"}, "body": {"text": "Q"}}]}
    with_input = {"instruction": "Q", "input": 7, "output": "A"}
    with_context = {"instruction": "Q", "context": "", "response": "A"}
    cases = [
        (
            {"prompt": "Q", "completion": "A", "meta": {"id": [1]}},
            "completion",
            [ASKED, ANSWERED],
        ),
        (
            {"response": "A", "system": "S", "prompt": "Q"},
            "response",
            [BRIEFED, ASKED, ANSWERED],
        ),
        (
            {"instruction": "Q", "input": None, "output": "A"},
            "instruction",
            [ASKED, ANSWERED],
        ),
        (with_input, "instruction", [("user", "Q\n\n7"), ANSWERED]),
        (with_context, "grounded_instruction", [ASKED, ANSWERED]),
        ({"question": "", "response": "A"}, "question", [("user", ""), ANSWERED]),
        (
            {"system": "S", "conversations": speaker_turns},
            "speakers",
            [BRIEFED, ASKED, ANSWERED],
        ),
        ({"messages": messages}, "messages", [ASKED, ("tool", ""), ("", "")]),
        ({"thread": thread}, "thread", [ASKED]),
        ({"messages": [{"role": "user", "content": [{"text": "Q"}]}]}, None, None),
        ({"meta": {"prompt": "Q", "completion": "A"}}, None, None),
    ]
    expected = {json.dumps(record): outcome for record, *outcome in cases}
    expected |= dict.fromkeys([None, "", "{", "7"], [None, None])
    rows = [(record, "mine", "mine") for record in [*expected, *expected]]
    converted_df = with_turns(
        create_df(spark, rows, "record string, turns string, name string")
    )

    actual = converted_df.collect()
    assert len(actual) == len(rows) and {row.name for row in actual} == {"mine"}
    assert {row.record: [row.layout, row.turns] for row in actual} == expected
    assert_same_rows(
        summarize_unknown_schemas(converted_df),
        [
            ([], 8),
            (["messages[].content[].text", "messages[].role"], 2),
            (["meta.completion", "meta.prompt"], 2),
        ],
    )


def test_layout_path_sets_are_unique():
    path_sets = [tuple(paths) for layout in LAYOUTS for paths in layout.path_sets()]
    assert len(path_sets) == len(set(path_sets))


def test_template_round_trips_arbitrary_turns(spark):
    markers = [chat_template.TURN_START, chat_template.TURN_END]
    fragments = [
        *chat_template.CONTROL_STRINGS,
        *markers,
        "&#60;",
        "&#38;",
        "&#10;",
        *"&#<|[\n; é📘",
    ]
    rng = random.Random(0)

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    def random_turn() -> tuple:
        return (
            rng.choice(["user", "assistant", "assistant", random_text()]),
            random_text(),
        )

    chats = [[random_turn() for _ in range(n % 6)] for n in range(600)]
    chats += [[("assistant", "long " * 300_000)], [(None, None), ("assistant", None)]]
    chats_df = create_df(spark, [(chat,) for chat in [*chats, None]], TURNS_SCHEMA)
    rendered_df = chats_df.withColumn("out", chat_template.render_chat(col("turns")))
    rendered_df = rendered_df.select("turns", "out.*").withColumns(
        {
            "parsed": chat_template.parse(col("text")),
            "masked": chat_template.extract_masked_text(col("text"), col("loss_mask")),
        }
    )
    for row in rendered_df.collect():
        if row.turns is None:
            assert row.text is None
            continue
        turns = [(role or "", content or "") for role, content in row.turns]
        assert row.parsed == turns
        assert row.masked == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert row.text.count("<|") == 2 * len(turns)
        assert not any(
            control in row.text for control in chat_template.CONTROL_STRINGS[2:]
        )


def test_conversion_handles_empty_input_and_avoids_shuffles_and_python_udfs(spark):
    assert collect_turns(create_df(spark, [], ROW_SCHEMA)).count() == 0
    assert with_turns(create_df(spark, [], "record string")).count() == 0
    plan = get_physical_plan(
        with_turns(spark.range(3).selectExpr("string(id) AS record"))
    )
    assert "Exchange" not in plan and "Python" not in plan
