"""Tests that streaming results are unaffected by batch boundaries and pre-commit failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from splitmart.catalog import JOBS, STREAMS
from splitmart.errors import LoadError
from splitmart.plans.shop import ShopContext
from tests.building import make_arrow_table, at, event
from tests.comparing import assert_matches_sql, collect_rows, fetch_sql_rows

STATEMENTS = {
    "clean_events": "stream_clean_events",
    "unique_events": "stream_dedupe_events",
    "current_sessions": "stream_session_upserts",
    "first_exposure": "stream_first_exposure",
    "user_outcomes": "stream_user_outcomes",
    "checkout_completion": "stream_checkout_completion",
    "hourly_funnel": "stream_hourly_funnel",
    "quality_monitor": "stream_quality_monitor",
}


def fail_on_second_batch(apply_batch):
    """Wrap a batch handler to fail after writing the second batch, before its checkpoint commit."""

    def write_then_fail(*args):
        apply_batch(*args)
        if args[-1] == 1:
            raise RuntimeError("stopped on purpose")

    return write_then_fail


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("name", STREAMS)
def test_uncommitted_batch_is_applied_exactly_once_after_restart(
    spark, unruly_dir, kept, inbox, name
):
    def make_table():
        return STREAMS[name](ShopContext(spark, unruly_dir, kept))

    failing_table = make_table()
    rows = pq.read_table(f"{unruly_dir}/{failing_table.source.name}.parquet")
    rows = rows.take(random.Random(7).sample(range(len(rows)), len(rows)))
    if name == "unique_events":
        rows = rows.sort_by("received_ts")
    failing_table.apply = fail_on_second_batch(failing_table.apply)
    pq.write_table(rows.slice(0, len(rows) // 3), inbox / "first.parquet")
    failing_table.following(str(inbox)).start().awaitTermination()
    pq.write_table(rows.slice(len(rows) // 3), inbox / "second.parquet")
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_table.following(str(inbox)).start().awaitTermination()

    make_table().following(str(inbox)).start().awaitTermination()
    recovered_table = make_table()
    assert_matches_sql(recovered_table.read(), unruly_dir, STATEMENTS[name])
    if name == "hourly_funnel":
        hourly_rows = fetch_sql_rows(unruly_dir, STATEMENTS[name])
        assert recovered_table.late_events.read().count() == sum(
            row["late_events"] for row in hourly_rows
        )


def test_late_exposure_shifts_outcome_window_in_running_stream(
    spark, empty_dir, kept, inbox
):
    outcomes = STREAMS["user_outcomes"](ShopContext(spark, empty_dir, kept))
    batches = [
        (event(1, 1, "purchase", at(days=9)), []),
        (event(2, 1, "view_product", at(days=8)), [(at(days=8), 1, 2, 0)]),
        (event(3, 1, "logout", at(days=10)), [(at(days=8), 1, 3, 0)]),
        (event(4, 1, "view_product", at(days=1)), [(at(days=1), 0, 1, 1)]),
    ]
    query = outcomes.following(
        str(inbox), every="100 milliseconds", max_bytes=10**6
    ).start()
    try:
        for index, (row, expected) in enumerate(batches):
            pq.write_table(
                make_arrow_table("shop_events", [row]), inbox / "_incomplete"
            )
            (inbox / "_incomplete").rename(inbox / f"{index}.parquet")
            query.processAllAvailable()
            columns = "exposure_ts", "purchased", "events_in_window", "retained_7d"
            assert collect_rows(outcomes.read().select(*columns)) == expected
    finally:
        query.stop()


def test_replay_resumes_after_failure_and_is_idempotent(
    spark, unruly_dir, kept, monkeypatch
):
    name = "stream_session_upserts"
    table_cls = STREAMS["current_sessions"]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table_cls, "apply", fail_on_second_batch(table_cls.apply))
        JOBS[name](spark, unruly_dir, kept)
    for _ in range(2):
        assert_matches_sql(JOBS[name](spark, unruly_dir, kept), unruly_dir, name)


def test_replay_appends_new_events_and_rejects_modified_history(spark, tables, kept):
    def run_replay(*hours: int) -> list[int]:
        events = [event(hour, 1, "search", at(hours=hour)) for hour in hours]
        result = JOBS["stream_dedupe_events"](spark, tables(shop_events=events), kept)
        return sorted(row.event_id for row in result.collect())

    assert run_replay(2) == [2]
    assert run_replay(2, 3, 3) == [2, 3]
    for modified_hours in ((1, 2, 3, 3), (2, 3, 4), ()):
        with pytest.raises(LoadError, match="have changed"):
            run_replay(*modified_hours)
