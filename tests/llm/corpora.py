"""Small synthetic corpora and helpers shared across tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    """key start count runs digest keep_id fingerprint label words ids length size score
    spans kind value shard member rank row""".split()
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdeéfghijklmnoöprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def generate_edge_case_rows(seed: int = 0) -> Rows:
    """Generate rows with duplicate texts and ids, repeated passages, unusual whitespace and nulls."""
    rng = random.Random(seed)
    passages = [random_text(rng, size) for size in (5, 12, 13, 14, 30, 70)]
    texts = [
        " ".join(
            rng.choice([random_text(rng, 15), *passages])
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(40)
    ]
    texts += [texts[0]] * 20 + [
        texts[1].upper(),
        texts[1].title(),
        texts[2].replace(" ", "\t\n"),
    ]
    texts += [
        None,
        "",
        " \x0b\x0c\r ",
        "one",
        "one two",
        "a b c d",
        "😀 " * 40,
        "😀 " * 20,
    ]
    texts += [
        "x" * 40_000,
        "x" * 70,
        "la " * 500,
        "la " * 13,
        "\0" * 60,
        "\0" * 55 + "z",
    ]
    texts += [random_text(rng, 20_000) + " " + passages[-1]]
    ids = rng.sample(range(-50, 1000), len(texts) - 2) + [-(2**63), 2**63 - 1]
    rows = list(zip(ids, texts))
    return (
        rows
        + rows[:3]
        + [(ids[3], "another text"), (ids[4], None), (None, passages[-1])]
    )


def to_texts_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, in ascending id order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, with dummy columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), f"doc_id long, text string{extra_schema}")
    return df.coalesce(2).withColumns(
        {name: F.lit("clash") for name in _CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
