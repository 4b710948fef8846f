"""Test chat example formatting and lossless round trips. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.corpora import collect_by_id
from tillflow.llm.chat import expand_conversations, recover_conversations
from tillflow.llm.queries import chat_format_report


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: F.lit("clash") for name in ("turns", "written", "last")}
    )


def test_each_reply_yields_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Héllo"),
        ("user", "And?"),
        ("assistant", "###"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("user", "Bye")])
    ]
    first, second = (
        expand_conversations(make_turns_df(spark, rows[::-1])).sort("n_turns").collect()
    )
    assert first.text == "### user: Hi</turn>\n### assistant: Héllo</turn>\n"
    assert (
        second.text
        == first.text + "### user: And?</turn>\n### assistant: #\\#\\#</turn>\n"
    )
    loss_texts = [row.text[row.loss_start : row.loss_end] for row in (first, second)]
    assert loss_texts == ["Héllo", "#\\#\\#"]


def test_round_trip_preserves_adversarial_turns(spark):
    rng = random.Random(0)
    fragments = [
        "### ",
        "#",
        "assistant",
        ": ",
        ":",
        "</turn>",
        "</turn",
        "<",
        "\n",
        "\\",
        "$1",
        "😀",
    ]

    def make_fuzzed_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (
            rng.randrange(40),
            rng.choice([None, *range(6)]),
            rng.choice(["user", "assistant", "assistant", None, make_fuzzed_text()]),
            rng.choice(
                [None, make_fuzzed_text(), make_fuzzed_text(), make_fuzzed_text()]
            ),
        )
        for _ in range(300)
    ]
    rows += rows[:10] + [
        (40, 0, "assistant", "long \\ " * 50_000),
        (41, 0, "user", "alone"),
    ]
    turns_df = make_turns_df(spark, [*rows, (None, 0, "user", "lost")])
    examples_df = expand_conversations(turns_df, keep_unanswered=True)
    for row in examples_df.collect():
        assert row.text.count("###") == row.text.count("</turn>") == row.n_turns

    recovered = collect_by_id(recover_conversations(examples_df), "conv_id")
    assert set(recovered) == {row[0] for row in rows}
    for conv_id, row in recovered.items():
        input_turns = [turn[1:] for turn in rows if turn[0] == conv_id]
        sorted_turns = sorted(
            (i is None, i or 0, role or "", text or "") for i, role, text in input_turns
        )
        assert row.turns == [turn[2:] for turn in sorted_turns]
        assert row.trained == "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )


def test_report_hashes_recovered_turns(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b\\"), (1, 2, "assistant", None)]
    report = chat_format_report(make_turns_df(spark, rows)).first()
    assert (report.n_turns, report.loss_chars, report.n_examples) == (3, 2, 2)
    serialized_turns = b"user\na\nassistant\nb\\\nassistant\n\n"
    assert report.turns_sha256 == hashlib.sha256(serialized_turns).hexdigest()
    assert report.loss_sha256 == hashlib.sha256(b"b\\").hexdigest()


def test_empty_input(spark):
    assert chat_format_report(make_turns_df(spark, [])).collect() == []
