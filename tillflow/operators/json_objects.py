"""Strict parsing of a column that should hold exactly one JSON object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.entries import deduplicate_entries
from tillflow.functions.json_text import (
    STRING_MARKER,
    mark_strings,
    protect_numbers,
    restore_numbers,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}
_KIND_BY_FIRST_CHARACTER = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that it isn't inlined into later filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def _is_single_json_object(json_col: str, parsed_col: str) -> Column:
    """Check whether `json_col` parsed as one valid object with only whitespace around it.

    Spark's parsers stop after the first value and ignore trailing content. There is none if
    removing the last character makes the object invalid. That second parse is skipped for the
    common case of a flat record, whose only closing brace is its last character.
    """
    is_flat = (
        F.octet_length(F.substring_index(json_col, "}", 1))
        == F.octet_length(json_col) - 1
    )
    trimmed = F.btrim(json_col, F.lit(" \t\r\n"))
    no_trailing_text = F.json_object_keys(
        F.left(trimmed, F.length(trimmed) - 1)
    ).isNull()
    return (
        F.col(parsed_col)["_broken"].isNull()
        & trimmed.startswith("{")
        & (is_flat | no_trailing_text)
    )


def with_parsed_record(
    df: DataFrame, json_col: str, fields: Sequence[str]
) -> DataFrame:
    """Parse the given top-level `fields` of `json_col` into `record`, a struct of strings.

    String values are unquoted. Other values are returned as compact JSON, with numbers in their
    original format. For duplicate keys, the last value is used. The struct is null if the input
    isn't exactly one JSON object.
    """
    schema = ", ".join(f"`{name}` string" for name in (*fields, "_broken"))
    parsed = F.from_json(protect_numbers(F.col(json_col)), schema, _STRICT_JSON_OPTIONS)
    values = (restore_numbers(F.col("record")[name]).alias(name) for name in fields)
    record = F.when(_is_single_json_object(json_col, "record"), F.struct(*values))
    return with_column_computed_once(
        with_column_computed_once(df, "record", parsed), "record", record
    )


def explode_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Explode `json_col` to one row per top-level field, with its name (`member`) and type (`kind`).

    Rows that don't hold exactly one JSON object are dropped. For duplicate keys, the last value is
    used. An extra row with null `member` and `kind` represents the object itself.
    """
    wrapped = F.concat(F.lit('{"members":'), mark_strings(F.col(json_col)), F.lit("}"))
    parsed = F.from_json(
        wrapped, "members map<string,string>, _broken string", _STRICT_JSON_OPTIONS
    )
    root_entry = F.lit(None).cast("struct<key: string, value: string>")
    entries = F.concat(
        deduplicate_entries(F.col("_entries"), "key"), F.array(root_entry)
    )

    name = F.col("_entry.key")
    value = F.col("_entry.value")
    kind = F.when(name.isNull(), None).when(value.isNull(), "null")
    for first_char, json_type in _KIND_BY_FIRST_CHARACTER.items():
        kind = kind.when(value.startswith(first_char), json_type)
    return (
        with_column_computed_once(df, "_parsed", parsed)
        .filter(_is_single_json_object(json_col, "_parsed"))
        .withColumn("_entries", F.map_entries("_parsed.members"))
        .withColumn("_entry", F.explode(entries))
        .select(
            *df.columns,
            F.substr(name, F.lit(len(STRING_MARKER) + 1)).alias("member"),
            kind.otherwise("number").alias("kind"),
        )
    )
