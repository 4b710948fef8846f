"""Flatten the database's change data capture (CDC) log and route it to topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.entries import image_map, image_value
from tillflow.sources.schemas import NEW_ORDER, ORDER_DETAIL, USER_INFO

DATABASE = "shop"

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Map each topic to its source table and the change types published to it.
ROUTES = {
    NEW_ORDER: ("order_info", [INSERT]),
    ORDER_DETAIL: ("order_detail", [INSERT]),
    USER_INFO: ("user_info", [INSERT, UPDATE]),
}


def _is_row_change(database: str) -> Column:
    return (F.col("entry_type") == "ROWDATA") & (F.col("source_db") == database)


def resolve_target_topic(database: str = DATABASE) -> Column:
    """Return the target topic of a change entry, or null if no route matches."""
    topics = (
        F.when(
            (F.col("source_table") == table) & F.col("change_type").isin(change_types),
            topic,
        )
        for topic, (table, change_types) in ROUTES.items()
    )
    return F.when(_is_row_change(database), F.coalesce(*topics))


def row_changes(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Explode change entries into one row per inserted, updated or deleted row of `database`.

    `seq` and `row_no` define the change order. `image` is the after image, or the before image for
    a delete.
    """
    change_type = F.col("change_type")
    before = F.col("change.before_cols")
    after = F.col("change.after_cols")
    image = F.when(change_type == DELETE, before).otherwise(after)
    return (
        entries.filter(
            _is_row_change(database) & change_type.isin(INSERT, UPDATE, DELETE)
        )
        .select("*", F.posexplode("row_changes").alias("row_no", "change"))
        .withColumn("image", image)
        .drop("row_changes", "change")
    )


def route_changes(entries: DataFrame, database: str = DATABASE) -> DataFrame:
    """Convert each routed row change to a topic message, with a JSON payload of string values."""
    routed = entries.withColumn("topic", resolve_target_topic(database)).dropna(
        subset="topic"
    )
    payload = F.to_json(image_map("image"))
    return row_changes(routed, database).select(
        "seq", "row_no", "arrived_at", payload.alias("payload"), "topic"
    )


def extract_order_changes(
    entries: DataFrame, *columns: str, database: str = DATABASE
) -> DataFrame:
    """Extract `id` and `columns` from the row image of each order change, dropping null IDs."""
    changes = row_changes(
        entries.filter(F.col("source_table") == "order_info"), database
    )
    values = (image_value("image", name).alias(name) for name in ("id", *columns))
    return changes.select("seq", "row_no", "arrived_at", "change_type", *values).dropna(
        subset="id"
    )
