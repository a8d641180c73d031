"""Tests for the number of rows that end-to-end jobs read and shuffle."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from splitmart.catalog import JOBS, STREAMS
from splitmart.plans.marts.steps import build_marts_directly, refresh_marts
from splitmart.plans.shop import ShopContext
from splitmart.sources import landing
from tests.building import make_arrow_table, make_assignments, at, event, write_tables
from tests.measuring import measure_task_metrics

USERS, EVENTS_EACH = 10_000, 12


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write a shop dataset in which 1% of users have new events after the initial load."""
    events = [
        event(
            n,
            n % USERS,
            "view_product",
            at(seconds=n, days=40 * (n < USERS and n % 100 == 0)),
        )
        for n in range(USERS * EVENTS_EACH)
    ]
    assignments = make_assignments(dict.fromkeys(range(USERS), "control"))
    data_dir = tmp_path_factory.mktemp("busy")
    return write_tables(
        data_dir, shop_events=events, experiment_assignments=assignments
    )


@pytest.fixture(scope="module")
def frugal(spark):
    """Return a session whose broadcast threshold fits a few hundred rows but no full table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    return session


def test_incremental_refresh_shuffles_far_less_than_full_rebuild(frugal, busy_dir):
    shop = ShopContext(frugal, busy_dir)
    rebuild = measure_task_metrics(
        frugal, lambda: build_marts_directly(shop, shop.events)
    )
    refresh = measure_task_metrics(frugal, lambda: refresh_marts(shop))
    assert (
        refresh["shuffled"] < rebuild["shuffled"] / 20
        and refresh["read"] < rebuild["read"]
    )


@pytest.mark.parametrize("name", ["first_exposure", "user_outcomes"])
def test_small_batch_does_not_shuffle_stored_tables(frugal, busy_dir, tmp_path, name):
    shop = ShopContext(frugal, busy_dir)
    table = STREAMS[name](shop)
    table.apply(table.prepare(shop.raw_events), 0)
    late_events = [
        event(-user, user, "view_product", at(days=-1)) for user in range(1, 20)
    ]
    pq.write_table(
        make_arrow_table("shop_events", late_events), tmp_path / "late.parquet"
    )
    batch = table.prepare(frugal.read.parquet(str(tmp_path)))
    assert (
        0
        < measure_task_metrics(frugal, lambda: table.apply(batch, 1))["shuffled"]
        < USERS / 10
    )


def test_raw_data_validation_scans_events_at_most_twice(large, busy_dir):
    metrics = measure_task_metrics(
        large, lambda: JOBS["validate_raw_data"](large, busy_dir).collect()
    )
    assert 1 <= metrics["read"] // (USERS * EVENTS_EACH) <= 2


def test_landed_lines_are_parsed_once_for_all_tables_and_reports(
    large, unruly_dir, monkeypatch
):
    parse_counts = Counter()
    original_parse_lines = landing.parse_lines

    def spy_parse_lines(lines, settings, tables, headers):
        parse_counts.update(table.feed for table in tables)
        return original_parse_lines(lines, settings, tables, headers)

    monkeypatch.setattr(landing, "parse_lines", spy_parse_lines)
    summary = JOBS["stage_all_feeds"](large, unruly_dir)
    assert parse_counts == Counter(["users", "products", "assignments", "sessions"])
    assert not any("landing_lines" in file for file in summary.inputFiles())
