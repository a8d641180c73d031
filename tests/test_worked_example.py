"""End-to-end tests of a small synthetic experiment, from CSV input to the ship decision.

Expected values are calculated by hand. User 1 is assigned twice and purchases again exactly seven
days after exposure. User 2 returns exactly eight days after exposure. User 3 purchases before
exposure. User 4 purchases with a null discount. User 5 has no assignment, and user 6 is never
exposed.
"""

from dataclasses import replace
from datetime import datetime

import pytest

from splitmart import DEFAULTS
from splitmart.catalog import STEPS
from splitmart.operators import constraints, metrics, validation
from splitmart.plans.readouts.jobs import experiment_end_to_end
from splitmart.plans.shop import ShopContext
from splitmart.schemas import EVENTS, OUTCOME_MART_SCHEMA, PRODUCTS, SESSIONS, USERS
from tests.building import local
from tests.comparing import assert_rows_equal

ASSIGNMENTS_CSV = """\
experiment_name,user_id,variant,assignment_ts
exp1,1,control,2023-05-01
exp1,1,treatment,2023-05-02
exp1,2.0, treatment ,2023-05-01
exp1,3,control,2023-05-01
exp1,4,treatment,2023-07-01
exp1,6,control,2023-05-01
exp1,abc,control,2023-05-01
"""

SESSIONS_CSV = """\
session_id,user_id,session_start_ts,session_end_ts,device_type
10,1,2023-06-01 10:00:00,2023-06-01 10:10:00,mobile
11,1,2023-06-03 09:00:00,2023-06-03 09:20:00,mobile
12,1,2023-06-08 10:00:10,2023-06-08 10:05:10,mobile
20,2,2023-06-02 12:00:00,2023-06-02 12:05:00,desktop
21,2,2023-06-10 12:00:00,2023-06-10 12:01:00,desktop
30,3,2023-06-01 08:00:00,2023-06-01 08:30:00,mobile
31,3,2023-06-02 08:00:00,2023-06-02 08:10:00,mobile
40,4,2023-06-05 15:00:00,2023-06-05 15:10:00,mobile
50,5,2023-06-06 09:00:00,2023-06-06 09:05:00,desktop
60,6,2023-06-06 10:00:00,2023-06-06 10:05:00,mobile
"""

EVENTS_CSV = """\
event_id,event_ts,user_id,session_id,product_id,event_type,\
price_paid,quantity,discount_amount,properties
1,2023-06-01 10:00:00,1,10,,session_start,,,,
2,2023-06-01 10:00:10,1,10,1, View Product ,,,,
3,2023-06-01 10:01:00,1,10,1,AddToCart,,,,
4,2023-06-03 09:05:00,1,11,1,checkout_start,,,,
5,2023-06-03 09:06:00,1,11,1,purchase,35.00,2.0,5.00,
6,2023-06-08 10:00:10,1,12,1,purchase,20.00,,0.00,
7,2023-06-02 12:00:00,2,20,2,view_product,,,,
8,2023-06-10 12:00:00,2,21,2,view_product,,,,
9,2023-06-01 08:05:00,3,30,2,purchase,50.00,1.0,0.00,
10,2023-06-02 08:00:00,3,31,,search,,,,"{""query_len"": 7}"
11,2023-06-02 08:00:30,3,31,2,view_product,,,,
12,2023-06-05 15:00:05,4,40,1,view_product,,,,
13,2023-06-05 15:02:00,4,40,1,purchase,20.00,1.0,,
14,2023-06-05 15:11:00,4,40,,logout,,,,
15,2023-06-06 09:00:05,5,50,999,view_product,,,,
16,2023-06-06 10:00:05,6,60,1,pdp,9.99,,,
17,not-a-date,1,10,,view_home,,,,
18,2023-06-01 10:02:00,abc,10,,view_home,,,,
19,2023-06-01 10:03:00,1,,,search,,,,{bad
"""

FILES = {
    "users.csv": "user_id\n1\n2\n3\n4\n5\n6\n",
    "products.csv": "product_id,price\n1,20\n2,50\n",
    "experiment_assignments/may.csv": ASSIGNMENTS_CSV,
    "sessions/june.csv": SESSIONS_CSV,
    "events/june.csv": EVENTS_CSV,
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> ShopContext:
    data_dir = tmp_path_factory.mktemp("example")
    for path, text in FILES.items():
        (data_dir / path).parent.mkdir(exist_ok=True)
        (data_dir / path).write_text(text)
    publishing = replace(DEFAULTS.publishing, database="example")
    settings = replace(
        DEFAULTS, output_dir=str(data_dir / "output"), publishing=publishing
    )
    return ShopContext(spark, str(data_dir), settings)


@pytest.fixture(scope="module", autouse=True)
def readout(shop):
    return experiment_end_to_end(shop.spark, shop.data_dir, shop.settings).first()


def test_readout_metrics_and_decision(readout):
    assert readout[:11] == (16, 5, 65.0, 300.0, 2, 2, 0.5, 0.5, 0.0, 0.0, 1.0)
    assert readout.decision == "do_not_ship"


def test_clean_events_net_revenue(shop):
    revenue = dict(
        shop.lake.clean_events.read().select("event_id", "net_revenue").collect()
    )
    assert revenue == dict.fromkeys(range(1, 17), 0) | {5: 65, 6: 20, 9: 50, 13: None}
    assert local(shop.lake.clean_events.path).joinpath("dt=2023-06-10").is_dir()


def test_outcome_mart_matches_expected_rows(shop):
    assert_rows_equal(
        shop.lake.user_outcomes.read(),
        [
            (
                "exp1",
                1,
                "control",
                datetime(2023, 6, 1, 10, 0, 10),
                1,
                1,
                1,
                65,
                4,
                3,
                0,
                1200,
                1,
            ),
            (
                "exp1",
                2,
                "treatment",
                datetime(2023, 6, 2, 12),
                0,
                0,
                0,
                0,
                1,
                1,
                1,
                300,
                0,
            ),
            (
                "exp1",
                3,
                "control",
                datetime(2023, 6, 2, 8, 0, 30),
                0,
                0,
                0,
                0,
                1,
                2,
                0,
                None,
                0,
            ),
            (
                "exp1",
                4,
                "treatment",
                datetime(2023, 6, 5, 15, 0, 5),
                0,
                0,
                1,
                0,
                3,
                3,
                0,
                None,
                0,
            ),
            (
                None,
                5,
                None,
                datetime(2023, 6, 6, 9, 0, 5),
                0,
                0,
                0,
                0,
                1,
                1,
                1,
                None,
                0,
            ),
        ],
    )


def test_published_mart_is_queryable_with_sql(shop):
    outcomes = shop.spark.sql("SELECT * FROM example.mart_user_outcomes")
    expected = [("control", 2, 1, 0.5, 32.5), ("treatment", 2, 1, 0.5, 0.0)]
    assert_rows_equal(metrics.summarize_conversions(outcomes), expected)


def test_source_table_jobs_also_run_on_csv_feeds(shop):
    assert_rows_equal(
        shop.outcome_mart.select(*OUTCOME_MART_SCHEMA), shop.lake.user_outcomes.read()
    )


def test_analysis_steps_run_on_published_mart(shop):
    assert STEPS["summarise_conversion"](shop).count() == 2
    assert STEPS["analyse_conversion"](shop).first().lift == 0
    assert not STEPS["summarise_regression"](shop).first().converged


def test_staging_reports_variant_split(shop):
    split = shop.spark.read.parquet(shop.lake.report("variant_split"))
    assert dict(split.collect()) == {"control": 3, "treatment": 2}


def test_audits_flag_expected_events(shop):
    events, users, sessions, products = map(
        shop.source, (EVENTS, USERS, SESSIONS, PRODUCTS)
    )

    def collect_ids(df) -> list[int]:
        id_column = "row_id" if "row_id" in df.columns else "event_id"
        return sorted(row[id_column] for row in df.collect())

    assert collect_ids(validation.orphan_events(events, users, sessions, products)) == [
        15,
        18,
        19,
    ]
    assert collect_ids(validation.events_outside_session(events, sessions)) == [14]
    assert collect_ids(
        validation.find_purchase_field_violations(events, DEFAULTS.events)
    ) == [6, 13, 16]
    assert collect_ids(constraints.find_null_violations(events, EVENTS)) == [17, 18, 19]
    assert collect_ids(constraints.find_domain_violations(events, EVENTS)) == [
        2,
        3,
        4,
        16,
    ]
    assert collect_ids(constraints.find_invalid_json(events, "properties")) == [19]
