"""Tests for landing directories: both mart build paths, per-feed settings, and corrections."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from splitmart.catalog import JOBS, STEPS
from splitmart.errors import SettingsError
from splitmart.plans.marts.steps import read_published_users
from splitmart.plans.shop import ShopContext
from splitmart.plans.upkeep import corrections
from splitmart.schemas import OUTCOME_MART_SCHEMA, PRODUCTS
from splitmart.settings import Landing
from tests.building import make_assignments, at, event, landed, local
from tests.comparing import assert_rows_equal, collect_rows

EVENT_HEADER = "event_id,event_ts,user_id,session_id,event_type"


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)
    return str(base_dir)


def test_mart_build_paths_match_when_optional_columns_are_missing(
    spark, tmp_path, kept
):
    files = {
        "assignments/a.csv": "user_id,variant\n1,control",
        "assignments/b.csv": "user_id,variant,experiment_name\n2,treatment,other\n3,control,",
        "sessions.csv": "session_id,user_id\n1,1",
        "events/a.csv": f"{EVENT_HEADER},price_paid,quantity,note\n"
        "1,2023-06-01,1,1,view_product,,,hi\n2,2023-06-02,1,1,purchase,10.00,3,",
        "events/b.csv": f"{EVENT_HEADER},price_paid,discount_amount\n"
        "3,2023-06-01,2,2,view_product,,\n4,2023-06-02,2,2,purchase,8.00,1.00\n"
        "5,2023-06-01,3,3,view_product,,\n6,2023-06-02,3,3,purchase,8.00,",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    JOBS["experiment_end_to_end"](spark, landing_dir, kept)
    shop = ShopContext(spark, landing_dir, kept)
    mart = shop.lake.user_outcomes.read()
    expected = [(1, kept.experiment.name, 30.0), (2, "other", 7.0), (3, None, 0.0)]
    assert_rows_equal(mart.select("user_id", "experiment_id", "revenue"), expected)
    assert_rows_equal(shop.outcome_mart.select(*OUTCOME_MART_SCHEMA), mart)

    def snapshot_clean_events() -> tuple:
        df = spark.read.parquet(shop.lake.clean_events.path)
        return df.dtypes, collect_rows(df.orderBy("event_id"))

    before = snapshot_clean_events()
    STEPS["backfill"](shop)
    assert snapshot_clean_events() == before


def test_supports_per_feed_header_mappings_and_paths(spark, tmp_path, kept):
    files = {
        "crm/a.csv": "id,group\n7,control",
        "shelf.csv": "id,price\n5,2.50",
        "elsewhere/a.csv": "id,event_ts,UID,session_id,event_type,price\n"
        '9,2023-06-01,7,1,purchase,4.00\n10,"cut',
        "elsewhere/b.csv": "id\n11",
    }
    landing = Landing(
        feed_header_names={
            "assignments": {"id": "user_id"},
            "products": {"id": "product_id"},
            "events": {"id": "event_id", "price": "price_paid"},
        },
        input_paths={
            "assignments": "crm",
            "products": "shelf.csv",
            "events": f"{tmp_path}/elsewhere",
        },
        output_paths={"products": "goods", "events": f"{tmp_path}/actions"},
    )
    shop = ShopContext(
        spark, write_files(tmp_path, files), replace(kept, landing=landing)
    )
    STEPS["ingest_feeds"](shop)

    def read_rows(path: str, *columns: str) -> list[tuple]:
        return collect_rows(spark.read.parquet(path).select(*columns))

    assert read_rows(f"{kept.output_dir}/goods", "product_id", "base_price") == [
        (5, Decimal("2.5"))
    ]
    assert read_rows(f"{tmp_path}/actions", "event_id", "price_paid", "variant") == [
        (9, 4, "control")
    ]
    assert read_rows(shop.lake.report("malformed_records/events"), "line") == [
        ('10,"cut',)
    ]
    assert len(read_rows(shop.lake.report("refused_files/events"), "file_name")) == 1


@pytest.mark.parametrize(
    "setting",
    [{"input_paths": {"event": "a"}}, {"output_paths": {"users": "a", "events": "a/"}}],
)
def test_rejects_unknown_feeds_and_duplicate_output_paths(setting):
    with pytest.raises(SettingsError):
        Landing(**setting)


def test_corrections_update_and_delete_exposures_and_recover_from_failure(
    spark, tables, kept, monkeypatch
):
    views = [event(user, user, "view_product", at(days=user)) for user in (1, 2, 3, 4)]
    files = {
        "assignments-1": "user_id,variant\n1,treatment\n3,treatment",
        "sessions-1": "session_id,user_id,session_start_ts,session_end_ts\n"
        "4,4,2023-06-05,2023-06-05 00:01:00",
        "events-1": f"{EVENT_HEADER}\n"
        "1,2023-06-09,1,1,view_product\n2,2023-06-09,5,5,view_product\n"
        ",2023-06-09,5,6,view_product\n,2023-06-09,5,6,view_product",
    }
    data_dir = tables(
        shop_events=views,
        shop_sessions=[(4, 4, at(days=5), at(days=6), "mobile")] * 2,
        experiment_assignments=make_assignments({1: "control"}),
        landing_lines=landed(files),
    )
    shop = ShopContext(spark, data_dir, kept)

    def list_event_files() -> set[Path]:
        return set(local(shop.lake.current_events.path).rglob("*.parquet"))

    corrections.load_current_tables(shop)
    files_before = list_event_files()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corrections, "recompute_users", lambda *_: 1 / 0)
        corrections.apply_landed_files(shop)
    corrections.apply_landed_files(ShopContext(spark, data_dir, kept))
    files_after = list_event_files()
    assert {file.parent.name for file in files_before & files_after} == {
        "dt=2023-06-05"
    }
    corrections.apply_landed_files(ShopContext(spark, data_dir, kept))
    assert list_event_files() == files_after

    columns = "variant", "exposure_ts", "exposure_session_id", "events_in_window"
    assert_rows_equal(
        read_published_users(shop).select(
            "user_id", *columns, "avg_session_duration_seconds"
        ),
        [
            (1, "control", at(days=8), 1, 1, 0.0),
            (3, "treatment", at(days=3), 3, 1, 0.0),
            (4, None, at(days=4), 4, 1, 60.0),
            (5, None, at(days=8), 5, 3, 0.0),
        ],
    )


def test_records_list_missing_columns_instead_of_full_header(spark, tmp_path):
    files = {
        "products/a.csv": "base_price,note,category,product_id\n1.5,x,tea,17\n2,,tea,18.0",
        "products/b.csv": "product_id\n19\n2e1",
    }
    records = (
        ShopContext(spark, write_files(tmp_path, files))
        .landed([PRODUCTS])
        .records(PRODUCTS)
    )
    assert "header" not in records.columns
    assert collect_rows(records.orderBy("line_id").drop("line_id")) == [
        (17, "tea", Decimal("1.5"), {"note": "x"}, []),
        (18, "tea", Decimal(2), {"note": None}, []),
        (19, None, None, None, ["category", "base_price"]),
        (None, None, None, None, ["category", "base_price"]),
    ]
