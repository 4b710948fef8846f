"""Tests for keyed tables: upserts, keys that move between partitions, compaction and cleanup."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.tables import make_df, collect_sorted
from tillflow.session import settings
from tillflow.sources import files
from tillflow.sources import table as table_module
from tillflow.sources.table import Table, TableSpec

SCHEMA = "id string, dt date, seq bigint"
SPEC = TableSpec(
    "things", SCHEMA, day="dt", key=("id",), version=("seq",), movable=True
)
MONDAY, TUESDAY, WEDNESDAY = DAYS = [date(2024, 2, day) for day in (12, 13, 14)]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SPEC)


def upsert_rows(table, *rows):
    return table.upsert(make_df(table.spark, SCHEMA, list(rows)))


def test_empty_upsert_leaves_new_table_empty(table):
    assert upsert_rows(table) == []
    assert table.days() == []
    assert table.published().schema.names == ["id", "dt", "seq"]
    assert table.read().collect() == []


def test_partition_reads_return_latest_versions_after_out_of_order_upserts(
    table, monkeypatch
):
    monkeypatch.setattr(table_module, "_LAYERS_PER_MERGE", 2)
    rng = random.Random(3)
    versions = [(rng.choice("abcde"), rng.choice(DAYS), seq) for seq in range(30)]
    delivered = []
    for _ in range(6):
        delivered += (batch := rng.choices(versions, k=6))
        upsert_rows(table, *batch)
        latest_by_id = {
            row[0]: row for row in sorted(delivered, key=lambda row: row[2])
        }
        partition_rows = [
            row for day in DAYS for row in collect_sorted(table.read([day]))
        ]
        assert sorted(partition_rows) == sorted(latest_by_id.values())
    assert len(table.read([MONDAY]).inputFiles()) <= 2

    table.compact()
    assert collect_sorted(table.read()) == sorted(latest_by_id.values())
    assert len(table.read().inputFiles()) == len(DAYS)


def test_replayed_partition_move_returns_old_and_new_partitions(table):
    upsert_rows(table, ("a", MONDAY, 1), ("b", WEDNESDAY, 2))
    assert upsert_rows(table, ("a", TUESDAY, 3)) == [MONDAY, TUESDAY]
    assert upsert_rows(table, ("a", TUESDAY, 3)) == [MONDAY, TUESDAY]


def test_upsert_skips_unrelated_files_once_key_stats_are_collected(table):
    upsert_rows(table, ("a", MONDAY, 1), ("c", MONDAY, 2))
    (old_file,) = Path(table.path).glob("layer=*/dt=*/*.parquet")
    upsert_rows(table, ("x", TUESDAY, 3))
    old_file.write_text("made up for the test: reading this file would fail")
    assert upsert_rows(table, ("x", WEDNESDAY, 4)) == [TUESDAY, WEDNESDAY]
    assert upsert_rows(table) == []


def test_deleted_key_is_not_restored_by_replayed_older_version(spark, table):
    upsert_rows(table, ("a", MONDAY, 1), ("b", MONDAY, 1))
    table.upsert(
        make_df(spark, f"{SCHEMA}, removed boolean", [("a", TUESDAY, 2, True)])
    )
    upsert_rows(table, ("a", MONDAY, 1))
    assert collect_sorted(table.read()) == [("b", MONDAY, 1)]


def test_read_prunes_partitions(table):
    upsert_rows(table, ("a", MONDAY, 1), ("b", TUESDAY, 2))
    assert {Path(file).parent.name for file in table.read([MONDAY]).inputFiles()} == {
        f"dt={MONDAY}"
    }


def test_replace_overwrites_only_listed_partitions_including_empty_ones(spark, table):
    upsert_rows(table, ("a", MONDAY, 1), ("b", TUESDAY, 2), ("c", WEDNESDAY, 3))
    snapshot_df = table.read()
    table.replace(make_df(spark, SCHEMA, [("d", MONDAY, 0)]), [MONDAY, TUESDAY])
    assert collect_sorted(table.read(), "id") == [("c",), ("d",)]
    assert collect_sorted(snapshot_df, "id") == [("a",), ("b",), ("c",)]


def test_failed_write_leaves_table_unchanged(table):
    upsert_rows(table, ("a", MONDAY, 1))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            table.read().withColumn("id", F.raise_error("lost").cast("string"))
        )
    assert collect_sorted(table.read()) == [("a", MONDAY, 1)]


def test_concurrent_write_conflict_fails_slower_writer(
    spark, table, tmp_path, monkeypatch
):
    original_write = table._write

    def write_after_concurrent_commit(df):
        upsert_rows(Table(spark, str(tmp_path), SPEC), ("faster", MONDAY, 1))
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        upsert_rows(table, ("slower", MONDAY, 2))
    assert collect_sorted(table.read(), "id") == [("faster",)]


def test_full_load_writes_one_key_sorted_file_per_small_partition(spark, table):
    df = spark.range(900).selectExpr("string(hash(id)) id", "id seq")
    table.replace(
        df.withColumn("dt", F.date_add(F.lit(MONDAY), F.expr("int(seq % 3)")))
    )
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist() for file in table.read().inputFiles()
    ]
    assert [len(ids) for ids in ids_per_file] == [300] * 3
    assert all(ids == sorted(ids) for ids in ids_per_file)


def test_full_load_evaluates_input_once(spark, table):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def count_calls(seq):
        call_count.add(1)
        return str(seq)

    df = spark.range(100).select(
        count_calls("id").alias("id"), F.col("id").alias("seq")
    )
    table.replace(df.withColumn("dt", F.lit(MONDAY)))
    assert call_count.value == table.read().count() == 100


def test_full_load_splits_large_partition_across_tasks(spark, table):
    df = spark.range(40_000, numPartitions=8).selectExpr("sha(string(id)) id", "id seq")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        table.replace(df.withColumn("dt", F.lit(MONDAY)))
    row_counts = [pq.read_metadata(file).num_rows for file in table.read().inputFiles()]
    assert sum(row_counts) == 40_000 and max(row_counts) <= 10_000


def test_cleanup_deletes_only_files_written_by_current_run(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "_READER_GRACE_SECONDS", 0)
    upsert_rows(table, ("a", MONDAY, 1))
    (previous_run_layer,) = Path(table.path).glob("layer=*")
    next_run = Table(spark, str(tmp_path), SPEC)
    for key in "bc":
        next_run.replace(make_df(spark, SCHEMA, [(key, MONDAY, 1)]))
    assert len(list(Path(table.path).glob("layer=*"))) == 2
    assert next_run.unlisted() == [f"{previous_run_layer}/dt={MONDAY}"]


def test_existing_path_cannot_be_claimed_or_created(spark, tmp_path):
    path = str(tmp_path / "taken")
    files.create_text(spark, path, "first 一")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    with pytest.raises(FileExistsError):
        files.CreatedPathTracker(spark).claim(path)
    files.CreatedPathTracker(spark).release(path)
    assert files.read_text(spark, path) == "first 一"
