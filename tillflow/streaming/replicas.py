"""Streaming jobs that replicate the shop's database: the user table and a full CDC replica."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.entries import image_map, image_value, to_sorted_entries
from tillflow.operators.changes import DATABASE, DELETE, row_changes
from tillflow.operators.decoding import (
    with_history_version_columns,
    decode_and_validate,
)
from tillflow.sources.inputs import read_input
from tillflow.sources.schemas import USER_INFO
from tillflow.sources.table import REMOVED, Table, TableSpec
from tillflow.sources.warehouse import USERS
from tillflow.streaming.batches import foreach_valid_batch, upserts
from tillflow.streaming.runtime import Job, JobConfig, replay, start_job

REPLICA = TableSpec(
    "replica",
    "source_table string, id string, last_seq bigint, fields array<string>",
    tracking="row_no int",
    key=("source_table", "id"),
    version=("last_seq", "row_no"),
)


def start_user_store(
    spark: SparkSession, config: JobConfig, user_history: DataFrame | None = None
) -> Job:
    """Maintain the latest version of each user: backfill `user_history`, then stream the topic.

    The backfill is safe to rerun because it never overwrites records from the user topic.
    """
    table = Table(spark, config.output, USERS)
    if user_history is not None:
        table.upsert(with_history_version_columns(user_history.dropna(subset="id")))
    validated = decode_and_validate(config.topics(spark, USER_INFO), USER_INFO)
    writer = foreach_valid_batch(
        validated, config, "users", lambda batch: table.upsert(batch.rows)
    )
    return start_job(spark, config, users=writer)


def user_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user history, replay the user topic and return the user table."""
    starter = partial(
        start_user_store, user_history=read_input(spark, data_dir, "user_info")
    )
    return Table(
        spark, replay(spark, data_dir, "topic_messages", starter), USERS
    ).published()


def start_replica(
    spark: SparkSession, config: JobConfig, database: str = DATABASE
) -> Job:
    """Merge the inserts, updates and deletes of every table in `database` into one replica.

    Deletes are stored as tombstones with their log position, so a redelivered older entry can't
    restore a deleted row.
    """
    is_delete = F.col("change_type") == DELETE
    changes = row_changes(config.feed(spark, "change_entries"), database).select(
        "source_table",
        image_value("image", "id").alias("id"),
        F.col("seq").alias("last_seq"),
        "row_no",
        F.when(~is_delete, to_sorted_entries(image_map("image"))).alias("fields"),
        is_delete.alias(REMOVED),
    )
    keyed_changes = changes.dropna(subset=list(REPLICA.key))
    return start_job(
        spark,
        config,
        replica=upserts(keyed_changes, Table(spark, config.output, REPLICA)),
    )


def change_log_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log and return the final state of the replica."""
    warehouse = replay(spark, data_dir, "change_entries", start_replica)
    return Table(spark, warehouse, REPLICA).published()
