"""Boundary cases for file ingestion, merge and streaming jobs."""

from datetime import date
from decimal import Decimal as D

from tests.boundaries.cases import (
    BUY,
    CHECKOUT,
    EXPERIMENT,
    ONE_MICROSECOND,
    VIEW,
    C,
    T,
    did,
    register_case,
)
from tests.building import at, event, landed

JUNE_1, BIG_ID = date(2023, 6, 1), 2**53 + 1

# Deliberately malformed files. Line IDs start at 1 and continue across files.
LANDING_LINES = landed(
    {
        "users-1": f"UID,geo\n{BIG_ID}.0, de\n1,NA\nguest,US",
        "products-1": 'product_id,price\n1,3.995\n2,$5\n3,"4',
        "products-2": "price\n1",
        "sessions-1": "session_id,session_start_ts,session_end_ts\n"
        "1,2023-06-01T00:00:00.5,2023-06-01",
        "assignments-1": "user_id,group\n+1, treatment\n1.0,control\n2,",
        "events-1": "event_ts,UID,session_id,event_name,price_paid,quantity\n"
        "2023-06-01,1,1,Purchase,10,2.7",
    }
)
for job, rows in {
    "read_csv_files": [
        ("users", "users-1", None, 3, 3),
        ("products", "products-1", None, 3, 2),
        ("products", "products-2", "product_id", 1, 0),
        ("sessions", "sessions-1", None, 1, 1),
        ("assignments", "assignments-1", None, 3, 3),
        ("events", "events-1", None, 1, 1),
    ],
    "stage_users": [
        (2, BIG_ID, None, " de", None, None),
        (3, 1, None, None, None, None),
    ],
    "stage_products": [(6, 1, None, 4), (7, 2, None, None)],
    "stage_sessions": [(12, 1, None, at(seconds=0.5), at(), None, -0.5)],
    "stage_assignments": [
        (1, EXPERIMENT, T, None, 14),
        (2, EXPERIMENT, None, None, 16),
    ],
    "stage_all_feeds": [
        ("users", 1, 0, 3, 3, 2),
        ("products", 2, 1, 4, 2, 2),
        ("assignments", 1, 0, 3, 3, 2),
        ("sessions", 1, 0, 1, 1, 1),
    ],
    "clean_csv_events": [
        (18, None, at(), 1, 1, None, BUY, 10, 2, None, None, T, EXPERIMENT, 20, JUNE_1)
    ],
    "quarantine_csv_lines": [
        (4, "users", "users-1", 4, "missing_key", "guest,US"),
        (8, "products", "products-1", 4, "malformed", '3,"4'),
        (10, "products", "products-2", 2, "refused_file", "1"),
        (15, "assignments", "assignments-1", 3, "repeated_assignment", "1.0,control"),
    ],
    "union_event_batches": [
        ("landed", None, at(), 1, 1, None, "Purchase", 10, 2, *[None] * 4)
    ],
}.items():
    register_case(job, rows, landing_lines=LANDING_LINES)
register_case(
    "coerce_csv_values",
    [("users", "user_id", 1, 1, 1), ("users", "is_new_user", 2, 0, 1)],
    landing_lines=landed(
        {"users-1": "UID,is_new_user\n 017 ,TRUE\nNULL,0\n41.5,maybe"}
    ),
)
register_case(
    "upsert_users",
    [
        (1, None, "DE", None, None, "unchanged"),
        (BIG_ID, None, " de", "mobile", None, "updated"),
    ],
    landing_lines=LANDING_LINES,
    shop_users=[(1, None, "US"), (1, None, "DE"), (BIG_ID, None, "de", "mobile")],
)
register_case(
    "merge_new_assignments",
    [(1, EXPERIMENT, C, at(), False, True), (2, EXPERIMENT, None, None, True, False)],
    arms={1: C},
    landing_lines=LANDING_LINES,
)
register_case(
    "load_warehouse_tables",
    [
        ("shop_users", 3, 1, 0, 1, 1),
        ("shop_products", 0, 0, 0, 0, 0),
        ("experiment_assignments", 1, 1, 0, 0, 0),
        ("shop_sessions", 2, 0, 1, 0, 1),
        ("shop_events", 2, 0, 1, 0, 1),
    ],
    [did(1, "logout", product_id=None, session_id=session) for session in (1, 2)],
    {1: "Control"},
    shop_users=[(1, at(), "US", "mobile", True)] * 2
    + [(2, at(), "US", "tablet", True)],
    shop_sessions=[(user, user, at(), at(), "mobile") for user in (1, 2)],
)

# The second load contains a late-arriving earlier view and a duplicate of the purchase event.
SECOND_LOAD_TS = at(days=30)
LATE_EVENTS = [
    event(1, 1, VIEW, at(days=1), session_id=2),
    event(2, 1, BUY, at(days=7)),
    event(3, 1, VIEW, at(), received_ts=SECOND_LOAD_TS),
    event(2, 1, BUY, at(days=7), received_ts=SECOND_LOAD_TS, quantity=2),
]
RAW_EVENT_ROWS = [
    (1, at(days=1), 1, 2, 1, VIEW, None, None, None, None, at(days=1)),
    (2, at(days=7), 1, 1, 1, BUY, 10, 1, 0, None, at(days=7)),
    (3, at(), 1, 1, 1, VIEW, None, None, None, None, SECOND_LOAD_TS),
    (2, at(days=7), 1, 1, 1, BUY, 10, 2, 0, None, SECOND_LOAD_TS),
]
EXPECTED_OUTCOME = (EXPERIMENT, 1, C, at(), 0, 0, 0, 0.0, 2, 3, 0)
for job, rows in {
    "export_events_csv": RAW_EVENT_ROWS,
    "preview_events": [
        (position, *RAW_EVENT_ROWS[n]) for position, n in enumerate((0, 1, 3, 2), 1)
    ],
    "stream_dedupe_events": RAW_EVENT_ROWS[:3],
    "stream_first_exposure": [(*EXPECTED_OUTCOME[:4], 1)],
    "stream_user_outcomes": [(*EXPECTED_OUTCOME, 1)],
    "refresh_user_outcomes": [(*EXPECTED_OUTCOME, None, 1, "moved")],
    "merge_late_events": [
        (JUNE_1, 0, 1, 1, 0.0),
        (date(2023, 6, 2), 1, 0, 1, 0.0),
        (date(2023, 6, 8), 1, 0, 1, 10.0),
    ],
    "outcome_window_events": [
        (1, 1, at(days=1), VIEW, 0, at()),
        (1, 3, at(), VIEW, 0, at()),
    ],
    "exposure_session_events": [
        (1, 1, 3, at(), VIEW, at()),
        *[(1, 1, 2, at(days=7), BUY, at())] * 2,
    ],
    "flag_funnel_events": [
        *((n, 1, VIEW, True, False, False, False) for n in (1, 3)),
        *[(2, 1, BUY, False, False, False, True)] * 2,
    ],
    "pack_event_properties": [
        *((n, VIEW, '{"product_id":1,"variant":"control"}') for n in (1, 3)),
        *(
            (2, BUY, f'{{"product_id":1,"quantity":{n},"variant":"control"}}')
            for n in (1, 2)
        ),
    ],
}.items():
    register_case(job, rows, LATE_EVENTS, {1: C})
register_case(
    "outcome_window_sessions",
    [(1, 0, at(), None, at())],
    LATE_EVENTS,
    shop_sessions=[(day, 1, at(days=day)) for day in (-1, 0, 7)],
)
register_case(
    "attach_session_bounds",
    [(2, 1, at(days=1), at(), at(days=2)), (1, 2, at(days=7), None, None)],
    LATE_EVENTS[:2],
    shop_sessions=[(2, 1, at(), None), (2, 1, at(days=1), at(days=2))],
)
register_case(
    "backfill_clean_events",
    [
        (date(2023, 5, 31), "pdp_view", 1, 1),
        (JUNE_1, VIEW, 2, 1),
        (JUNE_1, "pdp_view", 1, 1),
    ],
    [
        did(1, "pdp", at(microseconds=-1)),
        did(1, "PDP"),
        did(1, VIEW),
        did(1, "pdp view"),
    ],
)
register_case(
    "stream_clean_events",
    [(1, at(), 1, 1, 1, BUY, 0, 1, 2, None, None, None, -2, JUNE_1, SECOND_LOAD_TS)],
    [
        event(
            1, 1, " Purchase", at(), discount_amount=D(2), received_ts=SECOND_LOAD_TS
        ),
        event(2, 1, VIEW, None),
    ],
)
register_case(
    "stream_session_upserts",
    [(1, 2, at(), at(minutes=1), None, 60.0, 3)],
    shop_sessions=[
        (1, 1, None, at(minutes=1), "mobile"),
        (1, 2, at(), at(minutes=1)),
        (1, 1, at(), None),
        (None, 1, at(), at()),
    ],
)
register_case(
    "stream_checkout_completion",
    [
        (1, 1, 1, at(), at(minutes=30), True),
        (1, 1, 1, at(microseconds=-1), None, False),
    ],
    [
        did(1, BUY, at(minutes=30)),
        did(1, BUY, session_id=2),
        *(
            did(1, CHECKOUT, at(microseconds=n), received_ts=SECOND_LOAD_TS)
            for n in (-1, 0, 0)
        ),
    ],
)
DELAYED_EVENTS = [
    did(1, BUY, received_ts=at(hours=2, **extra)) for extra in ({}, ONE_MICROSECOND)
]
register_case(
    "stream_hourly_funnel", [(at(), C, 1, 1, 0, 0, 0, 1, 10.0)], DELAYED_EVENTS, {1: C}
)
register_case(
    "stream_quality_monitor",
    [(at(hours=2), 2, 0, 0, 2, 0, 0, 7200.000001), (at(), 1, 1, 1, 0, 0, 1, None)],
    [*DELAYED_EVENTS, did(2, VIEW, None, product_id=None, quantity=1)],
    shop_users=[(1,), (1,)],
)
