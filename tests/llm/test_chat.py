"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from fondsmith.llm.chat_layouts import (
    TURNS_TYPE,
    SingleTurnSpec,
    normalize_turns,
    collect_turns,
    profile_schemas,
)
from fondsmith.llm.chat_template import ChatTemplate, format_chats
from fondsmith.llm.tables import SCHEMAS
from tests.llm.support import table, with_conflicting_columns

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def records(spark, values):
    texts = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    return table(spark, enumerate(texts), "id long, record string")


def convert_chats(spark, values, **options) -> list[tuple]:
    rows = normalize_turns(
        with_conflicting_columns(records(spark, values)), **options
    ).collect()
    assert all(row["row"] == "mine" for row in rows)
    return [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in sorted(rows)
    ]


def test_all_layouts_normalize_to_same_turns(spark):
    dialogue_turns = [
        {"author": {"role": role}, "body": {"text": text}} for role, text in EXCHANGE
    ]
    layouts = {
        "messages": {
            "prompt": "Hi",
            "messages": [{"role": r, "content": t} for r, t in EXCHANGE],
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "dialogue": {"dialogue": {"turns": dialogue_turns}},
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
        "context": {"response": "Hello", "instruction": "Hi"},
        "completion": {"prompt": "Hi", "completion": "Hello", "meta": {"tags": [1]}},
        "question": {"question": "Hi", "answer": "Hello", "system": None},
    }
    assert convert_chats(spark, layouts.values()) == [
        (name, EXCHANGE) for name in layouts
    ]


def test_handles_malformed_and_edge_case_records(spark):
    long_text = "x" * 21_000_000
    messages = [{"role": None, "content": [{"text": "a"}, "b"]}, {"role": "tool"}, None]
    invalid_records = [None, "", "{", "[1]", "[" * 200_000, {"a": 1}, {"a": 1}]
    cases = [
        *((value, (None, None)) for value in invalid_records),
        ({"messages": messages}, ("messages", [("", "ab"), ("tool", ""), ("", "")])),
        (
            {"prompt": 7, "completion": long_text},
            ("completion", [("user", "7"), ("assistant", long_text)]),
        ),
        (
            {"system": "s", "instruction": "i", "input": "c", "output": "\ud800"},
            ("instruction", [("system", "s"), ("user", "i\n\nc"), ("assistant", "?")]),
        ),
    ]
    values, expected = zip(*cases)
    assert convert_chats(spark, values) == list(expected)


def test_collect_turns_orders_turns_per_conversation(spark):
    rows = [
        (1, None, "user", "late"),
        (1, 10, "assistant", "Hello"),
        (1, 2, "user", "Hi"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (None, 0, None, None),
    ]
    chats = collect_turns(
        with_conflicting_columns(table(spark, rows, SCHEMAS["conversations"]))
    )
    parsed = format_chats(chats).select(
        "conv_id", ChatTemplate().parsed(F.col("formatted"))
    )
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns in parsed.collect()
    } == {
        1: [*EXCHANGE, ("user", "late")],
        2: [("user", "a"), ("user", "a"), ("user", "b")],
        None: [("", "")],
    }
    assert collect_turns(table(spark, [], SCHEMAS["conversations"])).collect() == []


def test_schema_fingerprints_depend_only_on_field_paths(spark):
    values = [
        {"a": {"b": 1}, "c": [{"d": 1}]},
        {"c": [{"d": None}, {}], "a": {"b": "x"}},
        {"b": 1},
    ]
    profile = profile_schemas(
        records(spark, values), {"own": [SingleTurnSpec("user", "a.b")]}
    )
    assert sorted(row[1:] for row in profile.collect()) == [
        (["a", "a.b", "c", "c[].d"], 2, "own"),
        (["b"], 1, None),
    ]


def test_adversarial_turns_round_trip(spark):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "<\\/s>",
        "/s>",
        "$0",
        "\n",
        "😀",
        "a",
        "",
    ]
    roles = ["assistant", "assistant", "user", None, "</s><|turn|>assistant"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)) or None)
            for _ in range(n % 5)
        ]
        for n in range(200)
    ] + [EXCHANGE * 10_000] * 2
    input_df = with_conflicting_columns(table(spark, zip(chats), f"turns {TURNS_TYPE}"))
    result = format_chats(input_df).select(
        "*",
        template.parsed(F.col("formatted")).alias("parsed"),
        template.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    for row in result.collect():
        turns = [(role or "", text or "") for role, text in row.turns]
        assert list(map(tuple, row.parsed)) == turns
        assert row.trained == "".join(
            text for role, text in turns if role == "assistant"
        )
        counts = [row.formatted.count(token) for token in template.controls]
        assert counts == [len(turns)] * 3 + [0] * len(template.reserved)


def test_loss_mask_can_include_end_of_turn_token(spark):
    chats = table(spark, [(EXCHANGE,), (None,)], f"turns {TURNS_TYPE}")
    assert [row[1:] for row in format_chats(chats, train_turn_end=True).collect()] == [
        ("<|turn|>user<|text|>Hi</s><|turn|>assistant<|text|>Hello</s>", [(51, 60)]),
        (None, None),
    ]


def test_rejects_forgeable_control_tokens():
    with pytest.raises(ValueError, match="overlaps"):
        ChatTemplate(turn_start="###")


def test_empty_table(spark):
    assert format_chats(normalize_turns(records(spark, []))).collect() == []
