"""Decode topic messages into records and validate them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.values import (
    PHONE_MASK,
    PHONE_VISIBLE_CHARS,
    parse_epoch_millis,
    parse_time_day,
)
from tillflow.operators.json_objects import with_parsed_record
from tillflow.sources.schemas import EVENT, JSON_NAMES, NEW_ORDER, STARTUP, TOPIC_FIELDS

MALFORMED = "malformed"
LATE = "late"

_VALIDATED_FIELDS = ("mid", "ts", "id", "create_time")
_PHONE_FIELD_PATTERN = rf'("consignee_tel"\s*:\s*)(?:("[^"]{{0,{PHONE_VISIBLE_CHARS}}})[^"]*|(\d{{1,{PHONE_VISIBLE_CHARS}}})\d*)'


def decode(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract `fields` as strings, and add `readable`: true if `payload` is one JSON object."""
    json_keys = {field: JSON_NAMES.get(field, field) for field in fields}
    return with_parsed_record(messages, "payload", list(json_keys.values())).selectExpr(
        *messages.columns,
        "record IS NOT NULL AS readable",
        *(f"record.{json_key} AS {field}" for field, json_key in json_keys.items()),
    )


def get_rejection_reason(topic: str) -> Column:
    """Return the rejection reason for a record of `topic`, or null if it is valid."""
    key = "mid" if topic in (STARTUP, EVENT) else "id"
    reason = F.when(F.col(key).isNull(), f"missing_{key}")
    if topic == STARTUP:
        return reason.when(F.col("ts").isNull(), "bad_ts")
    if topic == NEW_ORDER:
        return reason.when(parse_time_day("create_time").isNull(), "bad_create_time")
    return reason


def decode_and_validate(
    messages: DataFrame, topic: str, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode the messages of `topic`. Invalid messages get a `reason` and keep their payload.

    If `fields` is given, only those and the fields needed for validation are decoded.
    """
    fields = TOPIC_FIELDS[topic] if fields is None else fields
    decoded_fields = [
        name
        for name in TOPIC_FIELDS[topic]
        if name in fields or name in _VALIDATED_FIELDS
    ]
    records = decode(messages.filter(F.col("topic") == topic), decoded_fields)
    if "ts" in decoded_fields:
        records = records.withColumn("ts", parse_epoch_millis("ts"))
    return (
        records.withColumn(
            "reason",
            F.when(F.col("readable"), get_rejection_reason(topic)).otherwise(MALFORMED),
        )
        .withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
        .drop("readable")
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add the same `reason` as `decode_and_validate`, for all topics in a single pass."""
    decoded = decode(messages, _VALIDATED_FIELDS).withColumn(
        "ts", parse_epoch_millis("ts")
    )
    topic_reasons = (
        F.when(F.col("topic") == topic, get_rejection_reason(topic))
        for topic in TOPIC_FIELDS
    )
    reason = F.when(F.col("readable"), F.coalesce(*topic_reasons)).otherwise(MALFORMED)
    return decoded.select(*messages.columns, reason.alias("reason"))


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the valid records, marked as coming from a `live` topic."""
    records = validated.filter(F.col("reason").isNull()).drop(
        "reason", "payload", "topic"
    )
    return records.withColumn("live", F.lit(True))


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid messages and their raw payloads, with phone numbers masked."""
    masked_payload = F.regexp_replace(
        "payload", _PHONE_FIELD_PATTERN, f"$1$2$3{PHONE_MASK}"
    )
    return validated.filter(F.col("reason").isNotNull()).select(
        "seq",
        "row_no",
        "arrived_at",
        "topic",
        "reason",
        masked_payload.alias("payload"),
    )


def with_history_version_columns(records: DataFrame) -> DataFrame:
    """Add version columns to historical records, to match the output of `filter_valid_records`."""
    return records.withColumns({"live": F.lit(False), "row_no": F.lit(0)})
