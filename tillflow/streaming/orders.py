"""Streaming order jobs: the order table, hourly totals, order documents and overdue payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import (
    DAY_MS,
    SECOND_MS,
    SECOND_US,
    day_start_millis,
    utc_day,
)
from tillflow.functions.values import MONEY, parse_amount, parse_time
from tillflow.operators.changes import DATABASE, INSERT, UPDATE, extract_order_changes
from tillflow.operators.decoding import decode_and_validate
from tillflow.operators.joins import semi_join_by_id_range
from tillflow.operators.orders import PAID, UNPAID, clean_orders
from tillflow.operators.series import union_by_name
from tillflow.session import ReportCallback, log_report
from tillflow.sources.schemas import NEW_ORDER
from tillflow.sources.table import REMOVED, Table, TableSpec
from tillflow.sources.warehouse import ORDERS
from tillflow.streaming.batches import MicroBatch, foreach_valid_batch, foreach_batch
from tillflow.streaming.notes import BatchMetadataStore
from tillflow.streaming.runtime import Job, JobConfig, replay, start_job
from tillflow.streaming.totals import apply_changes_to_totals, compute_signed_changes

ORDER_DOCUMENTS = TableSpec(
    "order_documents",
    """seq bigint, id string, user_id string, order_status string, total_amount string,
    create_time string""",
    tracking="unnamed_seq bigint",
    key=("id", "unnamed_seq"),
    version=("seq",),
)

HOURLY_ORDERS = TableSpec(
    "hourly_orders",
    "dt date, hour string, order_count bigint, order_amount decimal(24,2)",
    tracking="batch string, written_ns bigint",
    day="dt",
    key=("dt", "hour"),
    version=("written_ns",),
)
_COUNTED_ORDERS = TableSpec(
    "hourly_orders_counted",
    f"id string, create_date date, create_hour string, total_amount {MONEY}",
    tracking="seq bigint, row_no int",
    day="create_date",
    key=("id",),
    version=("seq", "row_no"),
    movable=True,
)

UNPAID_ORDERS = TableSpec(
    "unpaid_orders",
    f"order_id string, user_id string, expires_at timestamp, total_amount {MONEY}",
    tracking="dt date",
    day="dt",
    key=("order_id",),
)
_OPEN_ORDERS = TableSpec(
    "unpaid_orders_open",
    UNPAID_ORDERS.columns,
    tracking="steps bigint, dt date",
    day="dt",
    key=("order_id",),
    version=("steps",),
    movable=True,
)


def start_order_store(spark: SparkSession, config: JobConfig) -> Job:
    """Maintain the order table: the latest version of each order, masked and partitioned by day."""
    table = Table(spark, config.output, ORDERS)
    validated = decode_and_validate(config.topics(spark, NEW_ORDER), NEW_ORDER)
    writer = foreach_valid_batch(
        validated,
        config,
        "orders",
        lambda batch: table.upsert(clean_orders(batch.rows)),
    )
    return start_job(spark, config, orders=writer)


def order_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order topic and return the order table."""
    warehouse = replay(spark, data_dir, "topic_messages", start_order_store)
    return Table(spark, warehouse, ORDERS).published()


def start_order_documents(
    spark: SparkSession, config: JobConfig, report: ReportCallback = log_report
) -> Job:
    """Upsert order records as documents, without validation, and report the count per batch.

    A record with an existing id overwrites that document. A record with a null id always becomes a
    separate document, keyed by its `seq` so that replays don't create duplicates.
    """
    table = Table(spark, config.output, ORDER_DOCUMENTS)

    def upsert_documents(batch: MicroBatch) -> None:
        table.upsert(batch.rows)
        saved_count = batch.rows.select(*ORDER_DOCUMENTS.key).distinct().count()
        report({"job": "order_documents", "batch": batch.number, "saved": saved_count})

    documents = config.feed(spark, "order_info").select(
        *"seq id user_id order_status total_amount create_time".split(),
        F.when(F.col("id").isNull(), F.col("seq")).alias("unnamed_seq"),
    )
    return start_job(
        spark, config, order_documents=foreach_batch(documents, upsert_documents)
    )


def order_document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order records and return the stored documents."""
    warehouse = replay(spark, data_dir, "order_info", start_order_documents)
    return Table(spark, warehouse, ORDER_DOCUMENTS).published()


def start_hourly_orders(spark: SparkSession, config: JobConfig) -> Job:
    """Incrementally maintain hourly order counts and amounts, including updates to earlier orders.

    Each batch adds its orders to the totals and retracts the versions they replace, so it doesn't
    need to read the day's other orders or other day partitions.
    """
    counted_orders_table = Table(spark, config.output, _COUNTED_ORDERS)
    totals_table = Table(spark, config.output, HOURLY_ORDERS)

    def update_totals(batch: MicroBatch) -> None:
        with compute_signed_changes(
            counted_orders_table, clean_orders(batch.rows)
        ) as changes:
            apply_changes_to_totals(
                totals_table,
                changes.rows.withColumnsRenamed(
                    {"create_date": "dt", "create_hour": "hour"}
                ),
                changes.stats["days"],
                config.batch_name(batch.number),
                order_count=F.lit(1),
                order_amount=F.col("total_amount"),
            )
            counted_orders_table.upsert(changes.rows.filter("sign = 1"))

    validated = decode_and_validate(config.topics(spark, NEW_ORDER), NEW_ORDER)
    writer = foreach_valid_batch(validated, config, "hourly_orders", update_totals)
    return start_job(spark, config, hourly_orders=writer)


def live_hourly_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order topic and return the hourly totals."""
    warehouse = replay(spark, data_dir, "topic_messages", start_hourly_orders)
    return Table(spark, warehouse, HOURLY_ORDERS).published()


def start_unpaid_orders(
    spark: SparkSession, config: JobConfig, database: str = DATABASE
) -> Job:
    """Monitor the change log and report orders that are still unpaid at their deadline.

    The current time is the latest arrival time of any entry, so heartbeats also advance it. Only
    the first insert of an id counts, however late a duplicate arrives, so every id stays in Spark's
    state store. Orders awaiting payment are partitioned by deadline day, and each batch reads only
    the partitions that are coming due.
    """
    open_orders_table = Table(spark, config.output, _OPEN_ORDERS)
    unpaid_orders_table = Table(spark, config.output, UNPAID_ORDERS)
    metadata_store = BatchMetadataStore(spark, config, "unpaid_orders")
    deadline = F.col("expires_at")

    def record_overdue_orders(batch: MicroBatch) -> None:
        now_us = batch.stats["now_us"]
        since_us = metadata_store.before(batch.number).get("now_us", now_us)
        since, now = (F.timestamp_micros(F.lit(ts_us)) for ts_us in (since_us, now_us))
        changed_orders = batch.rows.dropna(subset="order_id")
        open_orders_table.upsert(changed_orders)

        overdue_dfs = [
            changed_orders.filter(~F.col(REMOVED) & (deadline < now)).drop(REMOVED)
        ]
        since_ms, now_ms = (
            ts_us * SECOND_MS // SECOND_US for ts_us in (since_us, now_us)
        )
        due_days = [
            day
            for day in open_orders_table.days()
            if since_ms - DAY_MS < day_start_millis(day) <= now_ms
        ]
        if due_days:
            is_due = (deadline >= since) & (deadline < now)
            candidates = open_orders_table.versions(due_days).filter(is_due)
            current = semi_join_by_id_range(
                open_orders_table.read(due_days), candidates, ["order_id"]
            )
            overdue_dfs.append(current.filter(is_due))
        unpaid_orders_table.upsert(union_by_name(overdue_dfs))
        metadata_store.write(batch.number, now_us=now_us)

    entries = config.feed(spark, "change_entries")
    payment_status = _compute_payment_status(
        union_by_name(
            [_extract_payment_events(entries, database), entries.select("arrived_at")]
        )
    )
    writer = foreach_batch(
        payment_status, record_overdue_orders, now_us=F.max("now_us")
    )
    return start_job(spark, config, unpaid_orders=writer.outputMode("update"))


def _extract_payment_events(entries: DataFrame, database: str) -> DataFrame:
    """Extract order inserts and payment updates. Inserts of unpaid orders include a deadline."""
    status = F.col("order_status")
    is_insert = F.col("change_type") == INSERT
    is_payment = (F.col("change_type") == UPDATE) & (status == PAID)
    deadline = F.when(is_insert & (status == UNPAID), parse_time("expire_time"))
    columns = ["user_id", "total_amount", "order_status", "expire_time"]
    return (
        extract_order_changes(entries, *columns, database=database)
        .filter(is_insert | is_payment)
        .select(
            *"id user_id change_type seq row_no".split(),
            parse_amount("total_amount").alias("total_amount"),
            F.unix_micros(deadline).alias("deadline_us"),
            F.when(is_payment, F.unix_micros("arrived_at")).alias("paid_us"),
        )
    )


def _compute_payment_status(events: DataFrame) -> DataFrame:
    """Return the payment status of each order that has had a deadline.

    Orders are marked `removed` unless they await payment. An extra row with a null id holds the
    arrival time of the latest entry in `now_us`.
    """
    insert_event = F.struct("seq", "row_no", "user_id", "total_amount", "deadline_us")
    deadline_us = F.col("deadline_us")
    paid_us = F.col("paid_us")
    return (
        events.groupBy(F.col("id").alias("order_id"))
        .agg(
            F.min(F.when(F.col("change_type") == INSERT, insert_event)).alias("placed"),
            F.min(paid_us).alias("paid_us"),
            F.max(deadline_us).alias("any_deadline_us"),
            F.count("*").alias("steps"),
            F.max(F.unix_micros("arrived_at")).alias("now_us"),
        )
        .filter("any_deadline_us IS NOT NULL OR now_us IS NOT NULL")
        .select("*", "placed.*")
        .withColumn(
            REMOVED, deadline_us.isNull() | (paid_us <= deadline_us).eqNullSafe(True)
        )
        .withColumn(
            "expires_at", F.timestamp_micros(F.coalesce(deadline_us, "any_deadline_us"))
        )
        .withColumn("dt", utc_day("expires_at"))
    )


def live_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log and return the orders that weren't paid by their deadline."""
    warehouse = replay(spark, data_dir, "change_entries", start_unpaid_orders)
    return Table(spark, warehouse, UNPAID_ORDERS).published()
