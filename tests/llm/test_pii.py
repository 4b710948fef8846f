"""Test PII base spans against reference regexes, and the spans added by weak supervision.

All names, addresses and numbers are synthetic test data.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    to_texts_by_id,
    generate_edge_case_rows,
    collect_by_id,
    documents,
)
from tillflow.llm.pii import find_personal_data
from tillflow.llm.weak_supervision import (
    combine_votes,
    estimate_reliabilities,
    fit_logistic,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_base_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = """a@b.c _d@e.f jo.e@mail.example.com @ . - + ( ) 1 25 256 007 10.0.0.1 1.2.3.999 😀 é
        4111111111111111 4111-1111-1111-1111 4111111111111112 +49(30)555-0100 +1""".split()
    fragments += [" ", " ", "\n"]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)
    ]
    rows = [row for row in generate_edge_case_rows() if len(row[1] or "") < 9000] + [
        *enumerate(fuzzed_texts, 2000)
    ]
    result = collect_by_id(find_personal_data(documents(spark, rows)))
    base_spans = {
        doc_id: [span[:3] for span in row.spans if span.base]
        for doc_id, row in result.items()
    }
    assert base_spans == {
        doc_id: reference_base_spans(text)
        for doc_id, text in to_texts_by_id(rows).items()
    }


def test_long_repetitive_texts_do_not_hang_or_overflow(spark):
    texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "x@y" + ".z" * 150_000,
        "a@b.c " * 20_000,
    ]
    result = collect_by_id(find_personal_data(documents(spark, enumerate(texts))))
    assert [len(result[doc_id].spans) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]


@pytest.mark.parametrize(
    "background", [0, 300], ids=["alone", "among documents without cues"]
)
def test_weak_supervision_detects_pii_missed_by_base_patterns(spark, background):
    pii_cases = {
        "Please call me on {} tonight.": ("phone", "(202) 555-0143"),
        "Write to {} for details.": ("email", "jo (at) example (dot) org"),
        "Her SSN is {}.": ("national_id", "123-45-6789"),
        "Dear {}, thank you.": ("name", "Mary Taylor"),
        "He lives at {} now.": ("address", "12 Maple Street"),
        "Phone {} today.": ("phone", "+1 (202) 555-0143"),
    }
    non_pii_texts = [
        "Your order 202-555-0143 has shipped.",
        "See the General Public terms.",
        "Part A123-45-6789-X is sold out.",
        "Green Apples are on sale in version 1.2.3.4000.",
    ]
    texts = [
        template.format(value) for template, (_, value) in pii_cases.items()
    ] + non_pii_texts
    background_texts = [
        "x 8.8.4.4 y",
        "x +1 202 555 0143 y",
        "x a@example.com y",
        *["The Cat. Red Door"] * 9,
    ]
    result = collect_by_id(
        find_personal_data(
            documents(spark, enumerate(texts + background_texts * background))
        )
    )
    detected_spans = [
        [(span.kind, text[span.start : span.end]) for span in result[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]
    assert detected_spans == [[span] for span in pii_cases.values()] + [[]] * len(
        non_pii_texts
    )


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_recovers_reliabilities_and_labels_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.55])
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)
    is_correct, has_vote = (
        rng.random((len(true_labels), 5)) < rate for rate in (accuracies, 0.8)
    )
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote
    vote_patterns, counts = np.unique(votes[:15_000], axis=0, return_counts=True)

    reliabilities = estimate_reliabilities(vote_patterns, counts, prior=0.3)
    assert reliabilities == pytest.approx(accuracies, abs=0.03)
    probabilities = combine_votes(vote_patterns, reliabilities, prior=0.3)
    weights = fit_logistic(
        np.c_[vote_patterns, np.ones(len(vote_patterns))], probabilities, counts
    )
    held_out_votes = votes[15_000:]
    is_positive = true_labels[15_000:] > 0
    model_pred = held_out_votes @ weights[:-1] + weights[-1] > 0
    majority_pred = held_out_votes.sum(axis=1) > 0
    assert (model_pred == is_positive).mean() > (
        majority_pred == is_positive
    ).mean() + 0.05
