"""Tests for physical plan properties that affect performance on a cluster."""

import re
from datetime import date

import pytest

from splitmart.catalog import JOBS
from splitmart.operators.cleaning import eligible_events
from splitmart.operators.constraints import find_unknown_keys
from splitmart.operators.merging import prune_history
from splitmart.plans.events.steps import store_clean_events
from splitmart.plans.shop import ShopContext
from splitmart.sources.files import write_parquet


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "coerce_csv_values",
        "validate_raw_data",
        "metric_lift_tests",
        "multi_experiment_readout",
        "retention_curve",
        "search_length_profile",
        "approx_experiment_overlap",
    ],
)
def test_large_tables_avoid_broadcasts_cross_joins_and_python_udfs(
    large, unruly_dir, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Pandas", plan_of(JOBS[name](large, unruly_dir))
    )


def test_outcomes_scans_prune_unused_columns(spark, small_dir, plan_of):
    scans = re.findall(
        "ReadSchema: (.*)", plan_of(ShopContext(spark, small_dir).outcomes)
    )
    assert len(scans) == 3
    assert not re.search(
        "properties|received_ts|product_id|assignment_ts", "".join(scans)
    )


def test_salted_join_prunes_unused_columns(large, unruly_dir, plan_of):
    plan = plan_of(ShopContext(large, unruly_dir).outcomes.select("purchased"))
    assert "_salt" in plan and "price_paid" not in plan


def test_date_range_filter_prunes_partitions(spark, unruly_dir, plan_of):
    shop = ShopContext(spark, unruly_dir)
    store_clean_events(shop)
    stored = shop.lake.clean_events.read()
    plan = plan_of(
        eligible_events(stored, "search", date(2023, 6, 1), date(2023, 6, 2))
    )
    assert re.search(r"PartitionFilters: .*dt#\d+ >= 2023-06-01", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(event_name,search\)", plan)


def test_range_checks_push_filters_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(JOBS["range_violations"](spark, small_dir))
    assert re.search(r"PushedFilters: .*LessThan\(price_paid,0", plan)


def test_history_older_than_incoming_batch_is_not_scanned(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(20_000, numPartitions=20)
    df = df.selectExpr("id", "date_add(DATE '2023-06-01', int(id div 1000)) AS dt")
    history = write_parquet(df, str(tmp_path))
    recent = prune_history(history, df.where("id >= 19500"), id="id", dt="dt")
    assert len(recent.collect()) == 1000
    scan = recent._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000


def test_foreign_keys_are_aggregated_before_parent_join(large, small_dir, plan_of):
    shop = ShopContext(large, small_dir)
    tree = plan_of(find_unknown_keys(shop.raw_events, shop.users, "user_id")).split(
        "\n\n"
    )[0]
    assert tree.index("Join") < tree.index("HashAggregate")
