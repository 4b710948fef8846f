"""Log collector transforms: extract a request's log, timestamp it and route it to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.entries import form_field
from tillflow.functions.json_text import set_member
from tillflow.operators.json_objects import (
    with_column_computed_once,
    with_parsed_record,
)
from tillflow.sources.schemas import EVENT, STARTUP

REJECTED = "rejected"


def parse_log_requests(requests: DataFrame) -> DataFrame:
    """Extract the `log` form field from the body and parse its `type` and `mid` into `record`.

    `record` is null if the log is missing or malformed.
    """
    logs = with_column_computed_once(requests, "log", form_field("body", "log"))
    return with_parsed_record(logs, "log", ["type", "mid"])


def route_logs(requests: DataFrame) -> DataFrame:
    """Convert each request to one message and assign its topic.

    Device clocks are unreliable, so a log's `ts` is set to the time the request was received.
    App launches go to the startup topic and all other logs to the event topic. A request with a
    missing or malformed log goes to the `rejected` topic, with its raw body as the payload.
    """
    is_malformed = F.col("record").isNull()
    timestamped_log = set_member(F.col("log"), "ts", F.unix_millis("received_at"))
    topic = F.when(is_malformed, REJECTED).when(
        F.col("record.type") == STARTUP, STARTUP
    )
    return parse_log_requests(requests).select(
        "seq",
        F.lit(0).alias("row_no"),
        F.col("received_at").alias("arrived_at"),
        F.when(is_malformed, F.col("body")).otherwise(timestamped_log).alias("payload"),
        topic.otherwise(EVENT).alias("topic"),
    )
