"""Verify the scalability properties of query plans using small datasets."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.tables import write_feed_file, message, epoch_ms, collect_sorted
from tillflow import session
from tillflow.operators.activity import get_first_daily_launches
from tillflow.operators.decoding import filter_valid_records, decode_and_validate
from tillflow.operators.joins import join_as_of, repartition_messages, join_lookup
from tillflow.operators.sales import StreamJoinConfig, join_by_arrival_time
from tillflow.operators.search import page
from tillflow.operators.versions import deduplicate_messages, latest
from tillflow.plans import estimates
from tillflow.plans.dashboard import hourly_chart_series
from tillflow.plans.feed_health import feed_quality_daily, rejected_messages_daily
from tillflow.plans.records import (
    read_launches,
    read_lines,
    read_orders,
    read_sales_with_buyers,
)
from tillflow.session import settings
from tillflow.sources.inputs import read_input
from tillflow.sources.scratch import Staged
from tillflow.sources.table import Table
from tillflow.streaming import devices, sales

LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def get_query_plan(df: DataFrame, capsys) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.explain()
    return capsys.readouterr().out


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_join_splits_hot_key_when_lookup_is_grouped_by_join_key(spark):
    skewed_df = spark.range(100_000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 1) key", "uuid() text"
    )
    lookup_df = latest(spark.range(1000).selectExpr("id % 500 key", "id seq"), ["key"])
    text_predicate = "seq IS NULL OR text <> string(seq)"
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            max_partition_fraction(
                join_lookup(skewed_df, lookup_df, "key").filter(text_predicate)
            )
            < 0.1
        )
    # A plain join avoids reshuffling the lookup, but then AQE can't split the skew even if forced.
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    ):
        assert (
            max_partition_fraction(
                skewed_df.join(lookup_df, "key", "left").filter(text_predicate)
            )
            >= 0.75
        )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_lookup(spark.range(1), spark.range(1).selectExpr("int(id) id"), "id")


@pytest.mark.parametrize(
    "second", ["id", "if(id % 4 = 0, id, 7)"], ids=["steady", "burst"]
)
def test_as_of_join_distributes_hot_key_across_partitions(spark, second):
    df = spark.range(50_000, numPartitions=16).selectExpr(
        "'hot' key",
        "id seq",
        f"timestamp_seconds({second}) time",
        "sha(string(id)) text",
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = join_as_of(df, df, "key", "time", "time").filter(
            "text <> string(found.seq)"
        )
        assert max_partition_fraction(joined_df) < 0.15


@pytest.mark.parametrize(
    "key", ["id % 1000", "if(id % 4 = 0, id, 7)"], ids=["even", "hot"]
)
def test_repartition_and_deduplicate_use_one_balanced_shuffle(spark, capsys, key):
    df = spark.range(50_000, numPartitions=16).selectExpr(f"{key} key", "id div 2 seq")
    with settings(spark, LARGE_SCALE_CONF):
        deduplicated_df = deduplicate_messages(
            repartition_messages(df, ["key"]), "key", sorted_by=["key"]
        )
        assert get_query_plan(deduplicated_df, capsys).count("Exchange") == 1
        assert max_partition_fraction(deduplicated_df) < 0.15


def test_repartition_distributes_duplicates_of_hot_message(spark):
    df = spark.range(50_000, numPartitions=16).selectExpr(
        "1 key", "if(id % 4 = 0, id, 7) seq"
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert max_partition_fraction(repartition_messages(df, ["key"])) < 0.15


def test_hot_order_lines_are_joined_across_partitions(spark, samples):
    data_dir = str(samples / "sf0.01")
    hot_order_cols = {
        "order_id": F.lit("hot"),
        "arrived_at": F.timestamp_seconds(F.lit(0)),
    }
    order_df = (
        read_orders(spark, data_dir)
        .limit(1)
        .withColumns({**hot_order_cols, "id": F.lit("hot")})
    )
    lines_df = read_lines(spark, data_dir).withColumns(hot_order_cols)
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_fraction(
                join_by_arrival_time(order_df, lines_df, StreamJoinConfig(spread=64))
            )
            < 0.2
        )


def test_sales_plan_shuffles_once_per_table_and_twice_per_join(
    spark, awkward_dir, capsys
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_query_plan(read_sales_with_buyers(spark, awkward_dir), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 7)


def test_partial_window_group_limit_runs_before_shuffle(spark, awkward_dir, capsys):
    plan = get_query_plan(
        get_first_daily_launches(read_launches(spark, awkward_dir)), capsys
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_payload_is_parsed_once_despite_downstream_filters(spark, awkward_dir, capsys):
    orders_df = filter_valid_records(
        decode_and_validate(
            read_input(spark, awkward_dir, "topic_messages"), "new_order"
        )
    )
    plan = get_query_plan(orders_df.filter("user_id = '1'"), capsys)
    assert plan.count("from_json") == 1
    assert "EqualTo(topic,new_order)" in plan


def test_hourly_chart_prunes_unused_columns(spark, awkward_dir, capsys):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(hourly_chart_series(spark, awkward_dir), capsys),
    )
    assert [re.findall(r"(\w+):", schema) for schema in read_schemas] == [
        ["mid", "ts"],
        ["seq", "id", "total_amount", "create_time"],
    ]


def test_pagination_avoids_global_sort(spark, awkward_dir, capsys):
    plan = get_query_plan(
        page(read_input(spark, awkward_dir, "order_detail"), ["id"], 20, 10), capsys
    )
    assert "TakeOrderedAndProject(limit=30, offset=20" in plan
    assert "Exchange" not in plan


def test_feed_reports_scan_each_table_once(spark, awkward_dir, capsys):
    assert (
        get_query_plan(rejected_messages_daily(spark, awkward_dir), capsys).count(
            "FileScan"
        )
        == 1
    )
    plan = get_query_plan(feed_quality_daily(spark, awkward_dir), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (5, 2)


def test_heavy_hitter_sketches_are_merged_in_multiple_partitions(
    spark, awkward_dir, capsys, monkeypatch
):
    plans = []

    def capture_plan_and_stage(df: DataFrame) -> Staged:
        plans.append(get_query_plan(df, capsys))
        return Staged(df)

    monkeypatch.setattr(estimates, "Staged", capture_plan_and_stage)
    plans.append(
        get_query_plan(estimates.approx_heavy_hitters(spark, awkward_dir), capsys)
    )
    assert "hashpartitioning(group" in plans[0] and "SinglePartition" not in "".join(
        plans
    )


def test_lines_without_order_id_are_excluded_from_join_state(spark, config):
    write_feed_file(
        config.source, [message(seq, 0, "order_detail", id=seq) for seq in range(3)]
    )
    job = sales.start_unmatched_messages(spark, config)
    job.wait()
    assert job.queries[0].lastProgress["stateOperators"][0]["numRowsTotal"] == 0
    unmatched_df = Table(spark, config.output, sales.UNMATCHED_MESSAGES).read()
    assert collect_sorted(unmatched_df, "seq") == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "start", [devices.start_daily_active, devices.start_new_devices]
)
def test_device_micro_batches_do_not_scan_stored_tables(
    spark, config, monkeypatch, start
):
    monkeypatch.delattr(Table, "_scan")
    for seq in range(2):
        write_feed_file(
            config.source, [message(seq, 0, "startup", mid=seq, ts=epoch_ms(0))]
        )
        start(spark, config).wait()


def test_work_dir_uses_checkpoint_dir_and_requires_it_on_cluster(spark, monkeypatch):
    assert session.work_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.setattr(session, "runs_locally", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_dir(spark, "job")
