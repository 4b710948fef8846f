"""Lists of name and value pairs: form bodies, JSON members and the row images of a change log."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.values import as_column


def form_field(body: Column | str, name: str) -> Column:
    """The unescaped value of a form's first field called `name`.

    It is empty text when there is no such field or the value has a broken escape. Escapes are
    checked here because the JVM's decoder lets some broken ones through, such as `%+1`.
    """
    name = re.escape(name)
    other_fields = rf"(?:(?!{name}[=&])[^&]*+&)*+"
    value = r"((?:[^&%]++|%[0-9A-Fa-f]{2})*+)(?:&|\z)"
    return F.try_url_decode(
        F.regexp_extract(body, rf"\A{other_fields}{name}={value}", 1)
    )


def deduplicate_entries(entries: Column, name: str) -> Column:
    """Keep, of the structs in an array that share the field `name`, only the last."""
    names = entries[name]

    def is_last(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(names), entry[name]) == F.size(names) - index

    all_different = F.size(F.array_distinct(names)) == F.size(names)
    return F.when(all_different, entries).otherwise(F.filter(entries, is_last))


def image_value(image: Column | str, column: str) -> Column:
    """One column of a row image; null if it is absent, and the last if it is named twice."""
    image = as_column(image)
    from_end = F.array_position(F.reverse(image["col_name"]), column).cast("int")
    return F.when(from_end > 0, F.try_element_at(image["col_value"], -from_end))


def to_non_null_map(entries: Column, name: str, value: str) -> Column:
    """Name and value structs as a map of the last of each name, leaving out nulls."""
    return F.map_from_entries(
        F.filter(
            deduplicate_entries(entries, name),
            lambda e: e[name].isNotNull() & e[value].isNotNull(),
        )
    )


def image_map(image: Column | str) -> Column:
    """A row image as a map of its non-null columns; a missing image is an empty map."""
    columns = to_non_null_map(as_column(image), "col_name", "col_value")
    return F.coalesce(columns, F.create_map().cast("map<string,string>"))


def to_sorted_entries(mapping: Column | str) -> Column:
    """A map of texts as a sorted array of `name=value`, which unlike a map can be compared."""
    pairs = F.transform(
        F.map_entries(mapping), lambda e: F.concat_ws("=", e["key"], e["value"])
    )
    return F.sort_array(pairs)
