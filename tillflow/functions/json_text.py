"""Targeted edits to raw JSON strings that preserve the rest of the payload verbatim.

All regex patterns are possessive and anchored, so matching is linear in the input length.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MARKER = "s"

_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_STRING = '"' + _STRING_REST
_WHITESPACE = r"[ \t\r\n]*+"
_FRACTIONAL = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0"

# Randomly generated to avoid collisions with payload content.
_NUMBER_MARKER = uuid.uuid4().hex


def protect_numbers(text: Column) -> Column:
    """Encode non-integer JSON numbers, at any depth, as marker-prefixed strings.

    Otherwise Spark converts them to strings via a double, turning 12345678.50 into 1.23456785E7.
    """
    prefix = rf"[:,\[]{_WHITESPACE}"
    number = rf"(?:{_FRACTIONAL})(?={_WHITESPACE}[,\]}}])"
    skipped = rf'(?:{_STRING}|[^":,\[]++|{prefix}(?!{number}))*+'
    marked = F.regexp_replace(
        text, rf"\G({skipped}{prefix})({number})", f'$1"#{_NUMBER_MARKER}$2"'
    )
    return F.when(text.rlike(rf"{prefix}(?:-0|-?\d++[.eE])"), marked).otherwise(text)


def restore_numbers(value: Column) -> Column:
    """Undo `protect_numbers` in a numeric or nested JSON value that was read as a string."""
    restored = F.regexp_replace(value, f'"?#{_NUMBER_MARKER}([^"]*+)"?', "$1")
    return F.when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def mark_strings(text: Column) -> Column:
    """Prefix keys and string values with `STRING_MARKER` to distinguish "1" from 1 after parsing."""
    return F.regexp_replace(
        text, rf'\G([^"]*+")({_STRING_REST})', f"$1{STRING_MARKER}$2"
    )


def set_member(json_object: Column, key: str, number: Column) -> Column:
    """Collapse a valid JSON object to one line and set `key` to `number` as its last member.

    Existing top-level members with that key are removed, regardless of position or Unicode escapes.
    """
    line = F.btrim(
        F.replace(F.replace(json_object, F.lit("\n")), F.lit("\r")), F.lit(" \t")
    )
    # Prepend a comma so that removing the first member needs no special case.
    delimited_members = F.concat(F.lit(","), line.substr(F.lit(2), F.length(line) - 2))
    key_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key
    )
    other_members = (
        F.when(
            json_object.rlike(f'"{key_pattern}"'),
            _drop_members(delimited_members, f'"{key_pattern}"'),
        )
        .when(json_object.contains('"'), delimited_members)
        .otherwise("")
    )
    members = F.concat(
        other_members, F.lit(f',"{key}":'), number.cast("string"), F.lit("}")
    )
    return F.overlay(members, F.lit("{"), 1)


def _drop_members(delimited_members: Column, key_pattern: str) -> Column:
    """Drop top-level members matching `key_pattern` from a string of comma-prefixed members.

    A regex cannot track nesting depth, so the text is split at each comma outside string literals.
    A fold over the segments then records the indices where dropping starts and stops at depth zero.
    """
    segments = F.regexp_extract_all(
        delimited_members, F.lit(rf',(?:{_STRING}|[^",]++)*+'), 0
    )

    def make_state(index: Column, depth: Column, boundaries: Column) -> Column:
        return F.struct(
            index.alias("place"), depth.alias("depth"), boundaries.alias("switches")
        )

    def update_state(state: Column, segment: Column) -> Column:
        without_strings = F.regexp_replace(segment, _STRING, "")
        depth_delta = F.regexp_count(without_strings, F.lit(r"[\[{]")) - F.regexp_count(
            without_strings, F.lit(r"[\]}]")
        )
        is_dropping = F.size(state.switches) % 2 == 1
        is_boundary = (state.depth == 0) & (
            segment.rlike(rf"\A,{_WHITESPACE}{key_pattern}") != is_dropping
        )
        boundaries = F.when(
            is_boundary, F.array_append(state.switches, state.place)
        ).otherwise(state.switches)
        return make_state(state.place + 1, state.depth + depth_delta, boundaries)

    def join_retained_segments(state: Column) -> Column:
        def is_retained(_: Column, index: Column) -> Column:
            return (
                F.size(F.filter(state.switches, lambda boundary: boundary <= index)) % 2
                == 0
            )

        return F.array_join(F.filter(segments, is_retained), "")

    initial_state = make_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
    return F.aggregate(segments, initial_state, update_state, join_retained_segments)
