"""Tests for loading and correcting date-partitioned tables without unnecessary shuffles."""

import random
from datetime import date
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from splitmart.plans.shop import ShopContext
from splitmart.plans.upkeep import corrections
from splitmart.scaling import days
from splitmart.scaling.concurrency import run_concurrently
from splitmart.sources.files import DatePartitionedTable
from splitmart.sources.folders import Folder
from splitmart.sources.lake import Lake
from tests.building import make_assignments, at, event, landed
from tests.comparing import assert_rows_equal
from tests.measuring import measure_task_metrics


def test_events_are_shuffled_once_on_load_and_not_on_small_merge(spark, tables, kept):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    payloads = [rng.randbytes(2000).hex() for _ in range(2000)]
    views = [
        event(n, n, "view_product", at(days=n % 3), properties=text)
        for n, text in enumerate(payloads)
    ]
    files = {
        "assignments-1": "user_id,variant\n0,treatment\n1,treatment",
        "events-1": "event_id,event_ts,user_id,session_id,event_type\n1,2023-06-01,1,1,search",
    }
    assignments = make_assignments(dict.fromkeys(range(1, 5000), "control"))
    data_dir = tables(
        shop_events=views,
        experiment_assignments=assignments,
        landing_lines=landed(files),
    )
    shop = ShopContext(session, data_dir, kept)
    payload_bytes = sum(map(len, payloads))
    load = measure_task_metrics(session, lambda: corrections.load_current_tables(shop))
    merge = measure_task_metrics(session, lambda: corrections.apply_landed_files(shop))
    assert (
        load["shuffled_bytes"] < 1.5 * payload_bytes
        and merge["shuffled_bytes"] < 0.5 * payload_bytes
    )
    events = shop.lake.current_events.read().select("event_id", "event_name", "variant")
    unchanged = [(n, "view_product", "control") for n in range(2, len(views))]
    assert_rows_equal(
        events, [(0, "view_product", "treatment"), (1, "search", "control"), *unchanged]
    )


def test_lookup_by_day_splits_large_partitions_and_hot_keys(large, monkeypatch):
    monkeypatch.setattr(days, "ROWS_PER_TASK", 1000)
    facts_df = large.range(8000).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 7 WHEN id % 5 > 0 THEN id % 900 END AS user_id",
        "date_add(DATE '2023-06-01', int(id % 2)) AS dt",
    )
    lookup_df = large.range(500).selectExpr("id AS user_id", "-id AS label")
    joined_df = days.lookup_by_day(facts_df, lookup_df, ["user_id"])
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "user_id", "left"))
    with_partition_id = joined_df.withColumn("task", F.spark_partition_id())
    row_counts = [
        row["count"]
        for row in with_partition_id.groupBy("task", "dt").count().collect()
    ]
    assert len(row_counts) == 8 and max(row_counts) < 1300


def test_interrupted_file_move_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def make_df(start_id: int, offset_expr: str):
        ids = spark.range(start_id, start_id + 24, numPartitions=4)
        return ids.selectExpr(
            "id", f"date_add(DATE '2023-06-01', int({offset_expr})) AS dt"
        )

    original_hand_over = Folder.hand_over

    def move_one_file_and_fail(folder, name, target):
        original_hand_over(folder, name, target)
        if name.endswith(".parquet"):
            raise InterruptedError

    table = DatePartitionedTable(spark, str(tmp_path / "table"))
    rewritten_days = (1, 2, 3)
    table.replace(make_df(0, "id % 4"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "hand_over", move_one_file_and_fail)
        table.rewrite_days(
            [date(2023, 6, n) for n in rewritten_days],
            make_df(100, "id % 2"),
            gathered=True,
        )
    table = DatePartitionedTable(spark, table.path)
    table.finish_rewrite()
    assert_rows_equal(
        table.read(), make_df(100, "id % 2").union(make_df(0, "3").filter("id % 4 = 3"))
    )
    table.rewrite_days([date(2023, 6, 4)], make_df(0, "3").limit(0), gathered=True)
    assert_rows_equal(table.read(), make_df(100, "id % 2"))


def test_concurrent_steps_share_one_lake_instance(spark, empty_dir, monkeypatch):
    barrier = Barrier(2, timeout=60)

    def create_lake_after_barrier(*args) -> Lake:
        barrier.wait()
        return Lake(*args)

    monkeypatch.setattr("splitmart.plans.shop.Lake", create_lake_after_barrier)
    shop = ShopContext(spark, empty_dir)
    writer_lake, reader_lake = run_concurrently(
        spark, lambda: shop.lake, lambda: shop.lake
    )
    writer_lake.clean_events.replace_days(
        spark.range(0).withColumn("dt", F.lit(date(2023, 6, 1)))
    )
    assert reader_lake.clean_events.read().isEmpty()
    assert writer_lake is reader_lake is shop.lake
