"""Check that sketch estimates stay within their stated error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from math import ceil, floor

import pytest
from pytest import approx

from splitmart.catalog import JOBS
from splitmart.operators import sketches
from tests.comparing import assert_rows_equal, connect_duckdb, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "unruly_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_users_are_exact_within_sketch_capacity(spark, folder):
    by_day = defaultdict(list)
    for event in fetch_sql_rows(folder, "clean_events"):
        by_day[event["dt"]].append(event["user_id"])

    def count_active(day, window_days: int) -> int:
        return len(
            {
                user
                for lag in range(window_days)
                for user in by_day.get(day - timedelta(lag), ())
            }
        )

    expected = [
        (day, len(by_day[day]), *(count_active(day, n) for n in (1, 7, 28)))
        for day in by_day
    ]
    assert_rows_equal(JOBS["approx_active_users"](spark, folder), expected)


def test_large_active_user_estimates_are_independent_of_order_and_duplicates(spark):
    events = spark.range(600_000).selectExpr(
        "id AS user_id", "date_add(DATE '2023-06-01', int(id % 3) * 4) AS dt"
    )
    estimates = sorted(sketches.active_users(events).drop("event_count").collect())
    for row, active_days in zip(
        estimates, [(1, 1, 1), (1, 2, 2), (1, 2, 3)], strict=True
    ):
        assert row[1:] == approx([200_000 * n for n in active_days], rel=0.03)
    duplicated = events.union(events).repartition(13)
    assert_rows_equal(sketches.active_users(duplicated).drop("event_count"), estimates)


def test_overlap_is_exact_within_sketch_capacity(spark, folder):
    users = defaultdict(set)
    for row in fetch_sql_rows(folder, "arms_per_experiment"):
        if row["experiment_name"] is not None:
            users[row["experiment_name"]].add(row["user_id"])
    expected = [
        (a, b, len(users[a]), len(users[b]), len(users[a] & users[b]))
        for a, b in combinations(sorted(users), 2)
    ]
    assert_rows_equal(JOBS["approx_experiment_overlap"](spark, folder), expected)


def test_overlap_of_large_experiments_is_within_tolerance(spark):
    a = spark.range(300_000).selectExpr("id AS user_id", "'a' AS experiment_name")
    b = spark.range(200_000, 400_000).selectExpr(
        "id AS user_id", "'b ' AS experiment_name"
    )
    (result,) = sketches.estimate_experiment_overlap(a.union(b)).collect()
    assert result[2:] == approx((300_000, 200_000, 100_000), abs=9000)


def test_heavy_hitters_match_exact_counts(spark, folder):
    events = fetch_sql_rows(folder, "export_events_csv")
    result = JOBS["approx_heavy_hitters"](spark, folder)
    expected = []
    for column in ("user_id", "product_id"):
        counts = Counter(event[column] for event in events if event[column] is not None)
        total = counts.total()
        expected += [
            (column, value, n, total)
            for value, n in counts.items()
            if n * 1000 >= total
        ]
    assert_rows_equal(result, expected)


def test_heavy_hitters_are_detected_beyond_sketch_capacity(spark):
    hot_key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 999 = 1 THEN -2 WHEN id % 2100 = 2 THEN -3 END"
    events = spark.range(999_000).selectExpr(f"coalesce({hot_key_expr}, id) AS user_id")
    result = sketches.find_heavy_hitters(events, ["user_id"]).select(
        "id_value", "estimated_events"
    )
    assert dict(result.collect()) == approx({-1: 333_000, -2: 1000}, abs=300)


def test_session_quantiles_are_within_rank_error(spark, folder):
    variants = {
        row["user_id"]: row["variant"]
        for row in fetch_sql_rows(folder, "first_assignments")
    }
    durations = defaultdict(list)
    with connect_duckdb(folder) as connection:
        for session_id, user_id, start, end, _ in connection.execute(
            "FROM shop_sessions"
        ).fetchall():
            if None not in (session_id, start, end):
                durations[variants.get(user_id)].append((end - start).total_seconds())
    for variant, size, *estimates in JOBS["approx_session_duration_quantiles"](
        spark, folder
    ).collect():
        sorted_durations = sorted(durations.pop(variant))
        assert size == len(sorted_durations)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            low = floor((quantile - 0.001) * size) - 1
            high = ceil((quantile + 0.001) * size)
            assert (
                sorted_durations[max(low, 0)]
                <= value
                <= sorted_durations[min(high, size - 1)]
            )
    assert not durations
