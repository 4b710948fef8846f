"""JSON parsing is as strict as Python's parser. All malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.tables import make_df
from tillflow.functions.json_text import set_member
from tillflow.operators.json_objects import explode_json_fields, with_parsed_record

SEED_INPUTS = [
    '{"a":"x","b":12,"ts":5}',
    ' {"ts" : {"ts":[1,"]}"]},\n "a":1.50, "b":-0, "ts":null}\t',
    '{"b":true,"a":"q\\"\\\\","a":"\\u4e2d😀","":[{"a":2.0}],"c":"\\"ts\\":1,"}',
    '{"a":12345678.50,"b":1e3,"A":"s","big":123456789012345678901234567890123456789012}',
    "{ }",
    '{"\\u0061":12345678.50,"b":{"a":1.5,"n":[2.50,-0, 1E2,"3.0",[1.0]]},"t\\u0073":[1,{"ts":2}]}',
    '{"a":[12345678.50],"b":",1.50]","\\u0074s":1.0}',
]
ADVERSARIAL_INPUTS = [
    '{"a":1}]}',
    '{"a":1},{"a":2}',
    '{"a":1}{"a":2}',
    'null,"members":{"a":2}',
    '{"_broken":"x","a":1}',
    '{"a":"x\t,"b":1}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01.5}',
    '{"a":1,}',
    '{"a":1,1.5:2}',
    '[{"a":1}]',
    '""',
    "[]",
    "7",
    '﻿{"a":1}',
]
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


class RawNumber(str):
    """A JSON number stored as its original text."""


def parse_strict_object(text: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_float=RawNumber,
            parse_int=RawNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def typed(value: object) -> object:
    """Recursively tag scalars with their type so numbers differ from strings with the same text."""
    if isinstance(value, dict):
        return {name: typed(member) for name, member in value.items()}
    return list(map(typed, value)) if isinstance(value, list) else (type(value), value)


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(1)

    def mutate(text: str) -> str:
        position = rng.randrange(len(text))
        replacement = rng.choice(["", "", *'{}[]",:\\ \t\n0.-ex'])
        return (
            text[:position]
            + replacement
            + text[position + rng.choice([0, 1, 1, 3, 100]) :]
        )

    fuzzed_inputs = {mutate(rng.choice(SEED_INPUTS)) for _ in range(20_000)}
    return make_df(
        spark,
        "text string",
        [
            (text,)
            for text in [*SEED_INPUTS, *ADVERSARIAL_INPUTS, *sorted(fuzzed_inputs)]
        ],
    )


@pytest.mark.parametrize("members", [["a", "b"], []])
def test_records_match_strict_parser(texts, members):
    for text, record in with_parsed_record(texts, "text", members).collect():
        expected = parse_strict_object(text)
        assert (record is None) == (expected is None), text
        for name in members if record else ():
            value = expected.get(name)
            if isinstance(value, bool):
                assert record[name] == json.dumps(value), text
            elif isinstance(value, dict | list):
                assert typed(
                    parse_strict_object(f'{{"v":{record[name]}}}')["v"]
                ) == typed(value), text
            else:
                assert record[name] == value, text


def test_preserves_number_text_under_escaped_keys_and_in_nested_values(spark):
    text = r'{"total\u005famount":12345678.50,"trade_body":{"id":1.5},"mid":[12345678.50],"id":2.0}'
    members = ["total_amount", "trade_body", "mid", "id"]
    record = (
        with_parsed_record(make_df(spark, "text string", [(text,)]), "text", members)
        .first()
        .record
    )
    assert tuple(record) == ("12345678.50", '{"id":1.5}', "[12345678.50]", "2.0")


def test_member_types_match_strict_parser(texts):
    expected = Counter()
    for (text,) in texts.collect():
        if (members := parse_strict_object(text)) is not None:
            expected[text, None, None] += 1
            expected.update(
                (text, k, JSON_TYPE_NAMES.get(type(v), "number"))
                for k, v in members.items()
            )
    assert Counter(map(tuple, explode_json_fields(texts, "text").collect())) == expected


def test_set_member_replaces_target_and_preserves_other_members(texts):
    for text, updated_text in texts.select(
        "text", set_member(F.col("text"), "ts", F.lit(77))
    ).collect():
        if (original := parse_strict_object(text)) is not None:
            assert parse_strict_object(updated_text) == original | {"ts": "77"}, text
            assert [
                name for name, _ in json.loads(updated_text, object_pairs_hook=list)
            ].count("ts") == 1
            assert "\n" not in updated_text


def test_large_and_deeply_nested_logs_are_not_truncated(spark):
    nested_log = {
        "deep": json.loads("[" * 40 + "]" * 40),
        "trace": 'at "x"\n' * 100_000,
        "ts": 1,
        "a": "z",
    }
    wide_log = {f"k{i}": i for i in range(20_000)} | {"ts": 1, "a": "z"}
    df = make_df(
        spark, "text string", [(json.dumps(nested_log),), (json.dumps(wide_log),)]
    )
    updated_col = set_member(F.col("text"), "ts", F.lit(77))
    rows = (
        with_parsed_record(df, "text", ["a"]).select(updated_col, "record.a").collect()
    )
    assert [(json.loads(text), a) for text, a in rows] == [
        (log | {"ts": 77}, "z") for log in (nested_log, wide_log)
    ]
    assert [text.count('"ts"') for text, _ in rows] == [1, 1]
    assert explode_json_fields(df, "text").dropna().count() == len(nested_log) + len(
        wide_log
    )
