"""End-to-end pipelines, from the raw feeds to the dashboard.

Stages communicate only through published topics and have their own checkpoints, so each can be
stopped and restarted independently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.values import money_total, sum_or_zero
from tillflow.operators.series import union_by_name
from tillflow.plans.backfills import (
    daily_active_backfill,
    order_store_backfill,
    sale_detail_backfill,
)
from tillflow.plans.dashboard import get_dashboard_snapshot, first_seen_by_hour
from tillflow.session import (
    ReportCallback,
    log_report,
    run_concurrently,
    warehouse_dir,
    work_dir,
)
from tillflow.sources.inputs import input_path
from tillflow.sources.table import Table
from tillflow.sources.warehouse import COUPON_ALERTS, DAILY_ACTIVE, ORDERS, SALES
from tillflow.streaming import runtime
from tillflow.streaming.devices import start_daily_active
from tillflow.streaming.events import start_coupon_alerts
from tillflow.streaming.ingest import (
    CHANGE_TOPICS,
    LOG_TOPICS,
    start_change_router,
    start_log_collector,
)
from tillflow.streaming.orders import start_order_store
from tillflow.streaming.runtime import (
    Job,
    JobConfig,
    signal_end_of_input,
    replay,
    start_in_stages,
)
from tillflow.streaming.sales import start_sale_store


def _build_downstream_config(config: JobConfig, topics_subdir: str) -> JobConfig:
    return config.reading(f"{config.output}/{topics_subdir}")


def start_log_path(
    spark: SparkSession, config: JobConfig, time_zone: str = "UTC"
) -> Job:
    """Start the log collector and the downstream daily active job, with days in `time_zone`."""
    daily_active = partial(
        start_daily_active, time_zone=time_zone
    ), _build_downstream_config(config, LOG_TOPICS)
    return start_in_stages(spark, [(start_log_collector, config)], [daily_active])


def requests_to_hourly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log pipeline and count each day's devices by the hour they were first seen."""
    warehouse = replay(spark, data_dir, "log_requests", start_log_path)
    hourly_df = first_seen_by_hour(Table(spark, warehouse, DAILY_ACTIVE).read())
    return hourly_df.withColumnRenamed("value", "devices")


def start_database_path(spark: SparkSession, config: JobConfig) -> Job:
    """Start the CDC pipeline: route the change log to three topics, then load orders and sales."""
    cdc_config = _build_downstream_config(config, CHANGE_TOPICS)
    return start_in_stages(
        spark,
        [(start_change_router, config)],
        [(start_order_store, cdc_config), (start_sale_store, cdc_config)],
    )


def compute_daily_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate the daily active, alert, order and sale tables by day."""
    exprs_by_table = {
        DAILY_ACTIVE: ["1 AS devices"],
        COUPON_ALERTS: ["1 AS alerts"],
        ORDERS: ["1 AS order_count", "total_amount"],
        SALES: ["1 AS sale_count", "sku_num"],
    }
    combined_df = union_by_name(
        Table(spark, warehouse, spec).read().selectExpr(f"{spec.day} AS dt", *exprs)
        for spec, exprs in exprs_by_table.items()
    )
    return combined_df.groupBy("dt").agg(
        *(F.count(name).alias(name) for name in ("devices", "alerts", "order_count")),
        money_total("total_amount").alias("order_amount"),
        F.count("sale_count").alias("sale_count"),
        sum_or_zero("sku_num").alias("units"),
    )


def changes_to_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CDC pipeline and return daily order and sales totals."""
    warehouse = replay(spark, data_dir, "change_entries", start_database_path)
    return compute_daily_metrics(spark, warehouse).drop("devices", "alerts")


def start_all_jobs(
    spark: SparkSession,
    config: JobConfig,
    change_log: str,
    time_zone: str = "UTC",
    report: ReportCallback = log_report,
) -> Job:
    """Start both pipelines and coupon alerts, reading from `config.source` and `change_log`.

    Launches are assigned to days in `time_zone`, which should match the database's time zone.
    While the caller waits on the job, `report` receives a dashboard snapshot every five seconds.
    """
    log_config = _build_downstream_config(config, LOG_TOPICS)
    cdc_config = _build_downstream_config(config, CHANGE_TOPICS)
    job = start_in_stages(
        spark,
        [
            (start_change_router, replace(config, source=change_log)),
            (start_log_collector, config),
        ],
        [
            (partial(start_daily_active, time_zone=time_zone), log_config),
            (start_coupon_alerts, log_config),
            (start_order_store, cdc_config),
            (partial(start_sale_store, term_index=True, province_map=True), cdc_config),
        ],
    )
    return replace(
        job, refresh=lambda: report(get_dashboard_snapshot(spark, config.output))
    )


def all_jobs_live_dashboard(
    spark: SparkSession, data_dir: str, report: ReportCallback = log_report
) -> DataFrame:
    """Run all jobs concurrently on the recorded feeds and return the final daily metrics.

    Until the jobs catch up, a dashboard snapshot is built from their output tables every five
    seconds and passed to `report`.
    """
    run_dir = work_dir(spark, "live")
    requests_path, change_log_path = (
        input_path(data_dir, feed) for feed in ("log_requests", "change_entries")
    )
    config = JobConfig(
        requests_path,
        f"{run_dir}/warehouse",
        f"{run_dir}/checkpoint",
        trigger_seconds=0.1,
    )
    job = start_all_jobs(spark, config, change_log_path, report=report)

    def drain_job() -> None:
        job.catch_up()
        signal_end_of_input(spark, config)
        job.catch_up()

    with ThreadPoolExecutor(1) as pool:
        drain_future = pool.submit(drain_job)
        try:
            while not drain_future.done():
                wait([drain_future], runtime.REFRESH_SECONDS)
                job.refresh()
            drain_future.result()
        finally:
            job.stop()
    return compute_daily_metrics(spark, config.output)


def history_live_handover(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    time_zone: str = "+08:00",
) -> DataFrame:
    """Backfill a warehouse, stream the topics at `source` into it, then backfill it again.

    This is how a shop cuts over to streaming and later corrects historical data. Returns the total
    and streamed row counts per table and day.
    """
    config = JobConfig(
        source or input_path(data_dir, "topic_messages"),
        warehouse_dir(spark, output),
        checkpoint or work_dir(spark, "checkpoint"),
    )
    backfills = [
        partial(
            daily_active_backfill, spark, data_dir, config.output, time_zone=time_zone
        ),
        partial(order_store_backfill, spark, data_dir, config.output),
        partial(sale_detail_backfill, spark, data_dir, config.output),
    ]
    start_fns = (
        partial(start_daily_active, time_zone=time_zone),
        start_order_store,
        start_sale_store,
    )
    run_concurrently(spark, *backfills)
    start_in_stages(spark, [(start_fn, config) for start_fn in start_fns]).wait()
    run_concurrently(spark, *backfills)

    stored_df = union_by_name(
        Table(spark, config.output, spec)
        .read()
        .select(F.lit(spec.name).alias("store"), F.col(spec.day).alias("dt"), "live")
        for spec in (DAILY_ACTIVE, ORDERS, SALES)
    )
    count_exprs = F.count("*").alias("row_count"), F.count_if("live").alias("live_rows")
    return stored_df.groupBy("store", "dt").agg(*count_exprs)
