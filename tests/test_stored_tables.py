"""Tests for persisted job output after reruns, mid-run failures and invalid input."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from splitmart.catalog import JOBS
from splitmart.errors import LoadError, MissingColumnsError, MissingDataError
from splitmart.operators import constraints, marts
from splitmart.plans.events import steps as event_steps
from splitmart.plans.marts import steps as mart_steps
from splitmart.plans.shop import ShopContext
from splitmart.plans.upkeep import steps as upkeep_steps
from splitmart.schemas import SOURCE_TABLES
from splitmart.sources.files import DatePartitionedTable
from splitmart.sources.keyed_table import KeyedTable
from splitmart.sources.warehouse import CatalogWarehouse
from tests.building import make_assignments, at, event, local
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)

SESSION_EVENTS = [
    event(1, 1, "view_product", at()),
    event(2, 1, "purchase", at(days=2), quantity=3, discount_amount=Decimal(5)),
]


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


def stop(*_):
    raise SimulatedFailure


def list_parquet_files(table: DatePartitionedTable) -> set[Path]:
    return set(local(table.path).rglob("*.parquet"))


def drop_columns(data_dir: str, *columns: str) -> str:
    path = Path(data_dir, "shop_events.parquet")
    pq.write_table(pq.read_table(path).drop_columns(list(columns)), path)
    return data_dir


def test_rerun_recovers_from_publish_failure(spark, unruly_dir, kept, monkeypatch):
    name = "experiment_end_to_end"
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(CatalogWarehouse, "count", stop)
        JOBS[name](spark, unruly_dir, kept)
    assert_matches_sql(JOBS[name](spark, unruly_dir, kept), unruly_dir, name)

    rejected_df = spark.read.parquet(
        ShopContext(spark, unruly_dir, kept).lake.report("refused_files/*")
    )
    files = [
        list(file.values()) for file in fetch_sql_rows(unruly_dir, "read_csv_files")
    ]
    assert_rows_equal(rejected_df, [file[:3] for file in files if file[2]])


@pytest.mark.parametrize("name", ["quarantine_csv_lines", "merge_late_events"])
def test_rerun_is_idempotent(spark, unruly_dir, kept, name):
    JOBS[name](spark, unruly_dir, kept)
    assert_matches_sql(JOBS[name](spark, unruly_dir, kept), unruly_dir, name)


def test_user_and_assignment_merges_are_idempotent(spark, unruly_dir, kept):
    users = collect_rows(
        JOBS["upsert_users"](spark, unruly_dir, kept).drop("merge_action")
    )
    assignment_count = JOBS["merge_new_assignments"](spark, unruly_dir, kept).count()
    shop = ShopContext(spark, unruly_dir, kept)
    assert upkeep_steps.merge_users(shop).isEmpty()
    assert upkeep_steps.merge_assignments(shop).filter("inserted").isEmpty()
    assert_rows_equal(shop.lake.users.read(), users)
    assert shop.lake.assignments.read().count() == assignment_count


def test_merge_writes_only_partitions_with_new_events(large, tables, kept):
    first_run = ShopContext(large, tables(shop_events=SESSION_EVENTS), kept)
    event_steps.merge_events(first_run, first_run.events)
    before = list_parquet_files(first_run.lake.unique_events)
    incoming_events = [
        event(1, 1, "view_product", at(days=5)),
        event(3, 1, "logout", at(days=2)),
    ]
    second_run = ShopContext(large, tables(shop_events=incoming_events), kept)
    event_steps.merge_events(second_run, second_run.events)
    assert second_run.lake.unique_events.read().count() == 3
    after = list_parquet_files(second_run.lake.unique_events)
    assert before < after and {file.parent.name for file in after - before} == {
        "dt=2023-06-03"
    }


def test_backfill_overwrites_only_partitions_in_range(spark, tables, kept):
    events = [event(day, 1, "pdp", at(days=day)) for day in (-1, 0, 20, 21)]
    shop = ShopContext(spark, tables(shop_events=events), kept)
    event_steps.store_clean_events(shop)
    before = list_parquet_files(shop.lake.clean_events)
    event_steps.backfill(shop)
    names = dict(
        shop.lake.clean_events.read().select("event_id", "event_name").collect()
    )
    assert names == {
        -1: "pdp_view",
        0: "view_product",
        20: "view_product",
        21: "pdp_view",
    }
    unchanged_files = before & list_parquet_files(shop.lake.clean_events)
    assert {file.parent.name for file in unchanged_files} == {
        "dt=2023-05-31",
        "dt=2023-06-22",
    }


def test_refresh_recovers_from_failure_between_mart_writes(
    spark, unruly_dir, kept, monkeypatch
):
    calendar = replace(kept.calendar, loaded_until=at(days=4))
    shop = ShopContext(spark, unruly_dir, replace(kept, calendar=calendar))
    mart_steps.build_marts_directly(shop, shop.events.filter(shop.in_first_load))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(shop.lake.user_outcomes, "upsert", stop)
        mart_steps.refresh_marts(shop)
    mart_steps.refresh_marts(shop)
    assert_matches_sql(
        shop.lake.user_exposure.read(), unruly_dir, "build_user_exposure"
    )
    assert_matches_sql(
        shop.lake.user_outcomes.read(), unruly_dir, "build_user_outcomes"
    )


def test_duplicate_user_in_mart_leaves_warehouse_unchanged(spark, tables, kept):
    data_dir = tables(shop_events=SESSION_EVENTS)
    JOBS["publish_marts"](spark, data_dir, kept)
    shop = ShopContext(spark, data_dir, kept)
    shop.lake.user_exposure.replace(shop.lake.user_exposure.read().limit(0))
    outcomes = shop.lake.user_outcomes.read()
    shop.lake.user_outcomes.replace(outcomes.union(outcomes))
    with pytest.raises(LoadError, match="repeat a user_id"):
        mart_steps.publish_marts(shop)
    assert shop.warehouse.count(mart_steps.EXPOSURE_TABLE) == 1


@pytest.mark.parametrize(
    "name", ["publish_marts", "ab_analysis", "load_warehouse_tables"]
)
def test_publishing_over_jdbc(spark, small_dir, kept, jdbc_url, name):
    settings = replace(
        kept, publishing=replace(kept.publishing, jdbc_url=jdbc_url, connections=2)
    )
    assert_matches_sql(JOBS[name](spark, small_dir, settings), small_dir, name)


def test_load_fails_on_row_count_mismatch(spark, tables, monkeypatch):
    monkeypatch.setattr(CatalogWarehouse, "count", lambda *_: 0)
    with pytest.raises(LoadError, match="holds 0 rows after loading 1"):
        JOBS["publish_marts"](spark, tables(shop_events=SESSION_EVENTS))


@pytest.mark.parametrize(
    "events", [[], SESSION_EVENTS[1:]], ids=["no events", "no view"]
)
def test_marts_require_an_exposed_user(spark, tables, monkeypatch, events):
    monkeypatch.setattr(KeyedTable, "replace", stop)
    with pytest.raises(MissingDataError, match="no user is exposed"):
        JOBS["build_user_outcomes"](spark, tables(shop_events=events))


def test_misspelled_exposure_event_leaves_marts_unchanged(spark, tables, kept):
    data_dir = tables(shop_events=SESSION_EVENTS)
    JOBS["publish_marts"](spark, data_dir, kept)
    bad_settings = replace(
        kept, experiment=replace(kept.experiment, exposure_event="view_prodct")
    )
    with pytest.raises(MissingDataError, match="view_prodct"):
        JOBS["publish_marts"](spark, data_dir, bad_settings)
    assert JOBS["ab_analysis"](spark, data_dir, bad_settings).first().lift is None
    assert (
        JOBS["regression_analysis"](spark, data_dir, bad_settings).first().coefficient
        is None
    )
    shop = ShopContext(spark, data_dir, kept)
    assert shop.warehouse.count(mart_steps.OUTCOME_TABLE) == 1
    assert shop.lake.user_outcomes.read().count() == 1


def test_refresh_resumes_from_high_water_mark(spark, tables, kept):
    views = [event(day, day, "view_product", at(days=day)) for day in (1, 40, 41, 42)]
    first_run = ShopContext(spark, tables(shop_events=views[:3]), kept)
    mart_steps.build_marts_directly(
        first_run, first_run.events.filter(first_run.in_first_load)
    )
    mart_steps.refresh_marts(first_run)
    event_steps.merge_events(first_run)
    second_run = ShopContext(spark, tables(shop_events=views), kept)
    for table in ("marts", "unique_events"):
        assert_rows_equal(
            second_run.events_since(second_run.lake.load_mark(table)).select("user_id"),
            [[41], [42]],
        )
    mart_steps.refresh_marts(second_run)
    assert second_run.lake.user_outcomes.read().count() == 4
    assert second_run.lake.load_mark("marts").read() == at(days=42)


def test_error_lists_missing_columns(spark, tables):
    data_dir = drop_columns(tables(shop_events=SESSION_EVENTS), "user_id", "event_type")
    with pytest.raises(MissingColumnsError, match="event_type, user_id"):
        JOBS["clean_events"](spark, data_dir)


def test_missing_discount_column_defaults_to_zero(spark, tables):
    data_dir = drop_columns(
        tables(shop_events=SESSION_EVENTS), "discount_amount", "properties"
    )
    assert ShopContext(spark, data_dir).outcomes.first().revenue == 30


@pytest.mark.parametrize(
    "events, experiment, expected",
    [
        ({}, {}, (1, 25.0)),
        ({"price_basis": "line_total"}, {}, (1, 10.0)),
        ({}, {"outcome_window_days": 2}, (0, 0.0)),
        ({}, {"outcome_window_days": 2, "exposure_event": "purchase"}, (1, 25.0)),
        ({"purchase": "order", "aliases": {"purchase": "order"}}, {}, (1, 25.0)),
    ],
)
def test_outcomes_respect_settings(spark, tables, kept, events, experiment, expected):
    overrides = {
        "events": replace(kept.events, **events),
        "experiment": replace(kept.experiment, **experiment),
    }
    data_dir = tables(
        shop_events=SESSION_EVENTS,
        experiment_assignments=make_assignments({1: "control"}),
    )
    shop = ShopContext(spark, data_dir, replace(kept, **overrides))
    for outcomes in (shop.outcomes, shop.conversions):
        assert collect_rows(outcomes.select("purchased", "revenue")) == [expected]


def test_attach_experiment_uses_event_column_or_default(spark):
    exposure = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    rows = [(1, 1, None), (1, 2, "b"), (1, 3, "a")]
    events = spark.createDataFrame(
        rows, "user_id bigint, event_ts int, experiment_id string"
    )
    assert_rows_equal(
        marts.attach_experiment(exposure, events, "x"), [(1, "b"), (2, None)]
    )
    without_experiment = events.drop("experiment_id")
    assert_rows_equal(
        marts.attach_experiment(exposure, without_experiment, "x"), [(1, "x"), (2, "x")]
    )


def test_load_enforces_constraints_without_losing_rows(spark, unruly_dir, kept):
    JOBS["load_warehouse_tables"](spark, unruly_dir, kept)
    shop = ShopContext(spark, unruly_dir, kept)
    for table in SOURCE_TABLES:
        loaded = spark.table(f"{kept.publishing.database}.{table.name}")
        parents = {
            key: shop.warehouse.read(name) for key, name in table.parents.items()
        }
        report = constraints.constraint_report(loaded, table, parents).collect()
        assert not loaded.isEmpty() and not any(row.violations for row in report)
        rejected = spark.read.parquet(shop.lake.rejected(table.name)).drop("row_class")
        assert_rows_equal(loaded.union(rejected), shop.source(table))


def test_constraint_summary_matches_audit_counts(large, unruly_dir):
    expected = Counter()
    for constraint_type, audit in (
        ("not_null", "null"),
        ("domain", "domain"),
        ("range", "range"),
    ):
        for row in fetch_sql_rows(unruly_dir, f"{audit}_violations"):
            expected[row["table_name"], constraint_type, row["column_name"]] += 1
    keys = {table.name: ",".join(table.primary_key) for table in SOURCE_TABLES}
    for row in fetch_sql_rows(unruly_dir, "duplicate_keys"):
        expected[row["table_name"], "primary_key", keys[row["table_name"]]] += (
            row["row_count"] - 1
        )
    for row in fetch_sql_rows(unruly_dir, "orphan_user_references"):
        expected[row["table_name"], "foreign_key", "user_id"] += 1
    for row in fetch_sql_rows(unruly_dir, "orphan_events"):
        for parent in ("user", "session", "product"):
            if row[f"bad_{parent}"] and row[f"{parent}_id"] is not None:
                expected["shop_events", "foreign_key", f"{parent}_id"] += 1
    invalid_json_rows = fetch_sql_rows(unruly_dir, "invalid_event_properties")
    expected["shop_events", "json", "properties"] = len(invalid_json_rows)

    summary = JOBS["constraint_summary"](large, unruly_dir).collect()
    assert Counter({row[:3]: row.violations for row in summary}) == expected
