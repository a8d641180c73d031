"""Boundary cases for metrics, data quality audits and user behaviour reports."""

from datetime import date, datetime
from decimal import Decimal as D
from math import erfc, sqrt

from tests.boundaries.cases import (
    BUY,
    CART,
    CHECKOUT,
    EXPERIMENT,
    ONE_MICROSECOND,
    VIEW,
    C,
    T,
    did,
    register_case,
)
from tests.building import at, event


def make_session_start(user_id: int, referrer: str, event_ts: datetime) -> dict:
    return did(
        user_id, "session_start", event_ts, properties=f'{{"referrer": {referrer}}}'
    )


# User 1 completes the funnel in reverse, user 2 skips the cart, and user 3 buys outside the window.
FUNNEL_EVENTS = [
    *(did(user, VIEW) for user in (1, 2, 3, 4)),
    *(
        did(1, event_type, at(hours=hour))
        for hour, event_type in enumerate([BUY, CHECKOUT, CART], 1)
    ),
    did(2, BUY, at(), quantity=3, discount_amount=None),
    did(3, BUY, at(days=7), session_id=33),
]
FUNNEL_ASSIGNMENTS = {1: C, 2: C, 3: T}
SESSION_ROWS = [
    (1, 1, at(), at(minutes=2), "mobile"),
    (2, 2, at(microseconds=-1), at(hours=1), "mobile"),
]

register_case(
    "metric_scorecard",
    [
        (arm, *metric, *values[arm == T])
        for *metric, values in [
            ("purchase_conversion_rate", "primary", [(2, 1.0), (1, 0.0)]),
            ("add_to_cart_rate", "secondary", [(2, 0.5), (1, 0.0)]),
            ("revenue_per_user", "secondary", [(2, 5.0), (1, 0.0)]),
            ("bounce_rate", "guardrail", [(2, 0.0), (1, 1.0)]),
            ("avg_session_duration", "guardrail", [(1, 120.0), (0, None)]),
            ("d7_retention", "guardrail", [(2, 0.0), (1, 1.0)]),
        ]
        for arm in (C, T)
    ],
    FUNNEL_EVENTS,
    FUNNEL_ASSIGNMENTS,
    shop_sessions=SESSION_ROWS,
)
register_case(
    "funnel_progression",
    [
        (C, 1, VIEW, 2, None, 1.0),
        (C, 2, CART, 1, 0.5, 0.5),
        (C, 3, CHECKOUT, 1, 1.0, 0.5),
        (C, 4, BUY, 1, 1.0, 0.5),
        (T, 1, VIEW, 1, None, 1.0),
        (T, 2, CART, 0, 0.0, 0.0),
        (T, 3, CHECKOUT, 0, None, 0.0),
        (T, 4, BUY, 0, None, 0.0),
    ],
    FUNNEL_EVENTS,
    FUNNEL_ASSIGNMENTS,
)
register_case(
    "activity_diagnostics",
    [(1, C, 4, 3, 1), (2, C, 2, 0, 1), (3, T, 2, 1, 2), (4, None, 1, 0, 1)],
    FUNNEL_EVENTS,
    FUNNEL_ASSIGNMENTS,
)
register_case(
    "time_to_purchase",
    [(C, 2, 1800.0, 1800.0, 3240.0, 3564.0)],
    FUNNEL_EVENTS,
    FUNNEL_ASSIGNMENTS,
)
register_case(
    "revenue_basis_comparison",
    [(C, 2, 2, 1, 10.0, 20.0, 0.5), (T, 1, 0, 0, 0.0, 0.0, None)],
    FUNNEL_EVENTS,
    FUNNEL_ASSIGNMENTS,
)
register_case(
    "retention_curve",
    [
        (
            arm,
            day,
            num_users,
            num_users * (day in active_days),
            float(day in active_days),
        )
        for arm, num_users, active_days in ((C, 2, [0]), (T, 1, [0, 7]))
        for day in range(29)
    ],
    FUNNEL_EVENTS,
    FUNNEL_ASSIGNMENTS,
)
register_case(
    "daily_variant_metrics",
    [
        (date(2023, 6, 1), C, 6, 2, 2, 2, 2, 10.0),
        (date(2023, 6, 1), T, 1, 1, 1, 0, 0, 0.0),
        (date(2023, 6, 1), None, 1, 1, 1, 0, 0, 0.0),
        (date(2023, 6, 8), T, 1, 1, 1, 1, 1, 10.0),
    ],
    FUNNEL_EVENTS,
    FUNNEL_ASSIGNMENTS,
)
register_case(
    "ordered_session_funnel",
    [(C, 2, 1, 0, 0, 0.0), (T, 1, 0, 0, 0, 0.0), (None, 1, 1, 1, 1, 1.0)],
    [
        *FUNNEL_EVENTS,
        did(4, BUY),
        did(4, CHECKOUT),
        did(4, CART),
        did(3, CART, product_id=2),
    ],
    FUNNEL_ASSIGNMENTS,
)
register_case(
    "eligible_exposures",
    [(EXPERIMENT, 1, C, at(), 9, 3)],
    [
        did(1, VIEW, at(microseconds=-1)),
        did(1, VIEW, session_id=9),
        did(1, VIEW, session_id=8),
        did(1, VIEW, at(days=21, microseconds=-1)),
        did(2, VIEW, at(days=21)),
    ],
    {1: C},
)
register_case(
    "sessionize_events",
    [
        (1, 1, at(minutes=-30), at(), 3, 2),
        (1, 2, *[at(minutes=30, **ONE_MICROSECOND)] * 2, 1, 1),
    ],
    [
        did(1, VIEW, at(minutes=-30)),
        did(1, VIEW),
        did(1, CART, session_id=2),
        did(1, BUY, at(minutes=30, **ONE_MICROSECOND)),
    ],
)
register_case(
    "abandoned_carts",
    [(2, 2, 1, T, at(), at(hours=24)), (3, 3, 1, None, at(hours=2), None)],
    [
        *(did(user, CART) for user in (1, 2, 3)),
        did(1, BUY, session_id=9),
        did(2, BUY, at(hours=1), product_id=2),
        did(2, BUY, at(hours=24)),
        did(3, BUY, at(hours=1)),
        did(3, CART, at(hours=2)),
    ],
    {2: T},
)

# Product 1 is duplicated, product 2 costs less than its discount, and product 3 is unknown.
PRODUCT_ROWS = [(1, "toys", D(7)), (1, "Toys", D(4)), (2, "Toys", D(1))]
PURCHASE_EVENTS = [
    event(1, 1, BUY, at(), quantity=2, discount_amount=D("0.5")),
    event(2, 1, BUY, at(), product_id=2, price_paid=D("22.5"), discount_amount=D(3)),
    event(3, 2, BUY, at(), product_id=3, discount_amount=None),
]
register_case(
    "price_order_lines",
    [
        (1, 1, 2, D("0.5"), 10, 4, D("7.5"), D("2.5")),
        (2, 2, 1, 3, D("22.5"), 1, 0, D("22.5")),
        (3, 3, 1, None, 10, None, None, None),
    ],
    PURCHASE_EVENTS,
    shop_products=PRODUCT_ROWS,
)
register_case(
    "top_products_by_category",
    [
        (1, "Toys", 1, 1, 0, 1, 19.5),
        (2, "Toys", 2, 0, 0, 1, 19.5),
        (3, None, 1, 0, 0, 1, 0.0),
    ],
    [*PURCHASE_EVENTS, did(1, VIEW), did(1, VIEW, product_id=4)],
    shop_products=PRODUCT_ROWS,
)
register_case(
    "category_revenue_rollup",
    [
        ("detail", "Toys", "DE", 2, 1, 3, 39.0),
        ("detail", None, None, 1, 1, 1, 0.0),
        ("category", "Toys", None, 2, 1, 3, 39.0),
        ("category", None, None, 1, 1, 1, 0.0),
        ("total", None, None, 3, 2, 4, 39.0),
    ],
    PURCHASE_EVENTS,
    shop_products=PRODUCT_ROWS,
    shop_users=[(1, None, "US"), (1, None, "DE")],
)
register_case(
    "weekly_cohort_retention",
    [(date(2023, 5, 29), 0, 2, 1, 0.5), (date(2023, 5, 29), 1, 2, 1, 0.5)],
    [did(1, VIEW, at(days=day)) for day in (-4, -3, 4, 10)],
    shop_users=[(1, at(days=3)), (1, at(days=4)), (2, at(days=-3)), (3, None)],
)
register_case(
    "flag_new_users",
    [
        (1, datetime(2023, 1, 31), True),
        (2, datetime(2023, 1, 31, 0, 0, 1), False),
        (3, None, None),
    ],
    shop_users=[
        (1, datetime(2023, 1, 31)),
        (2, datetime(2023, 1, 31, 0, 0, 1)),
        (3,),
        (None,),
    ],
)
register_case(
    "clamp_events_to_session",
    [
        (1, 1, at(), at(), False),
        (2, 1, at(**ONE_MICROSECOND), at(), True),
        (3, 2, at(), at(), False),
    ],
    [
        event(1, 1, VIEW, at()),
        event(2, 1, VIEW, at(**ONE_MICROSECOND)),
        event(3, 2, VIEW, at()),
    ],
    shop_sessions=[
        (1, 1, at(days=1), at()),
        (1, 1, None, at(days=-1)),
        (2, 2, at(), None),
    ],
)
register_case(
    "assignment_integrity",
    [("a", 5, 3, 2, 1, 1)],
    experiment_assignments=[
        (1, "a", 1, C, None),
        (2, " a", 1, T, at()),
        (3, "a", 2, C, at()),
        (4, "a", 2, f"{C}\t", at(days=-1)),
        (5, "a", 3, T, at()),
        (6, "a", 3, None, at()),
    ],
)
register_case(
    "event_type_counts",
    [
        (" AddToCart", CART, 2, 3, 1),
        ("", "", 1, 2, 2),
        (CART, CART, 1, 3, 3),
        (None, "", 1, 2, 4),
    ],
    [did(1, event_type) for event_type in (None, CART, "", " AddToCart", " AddToCart")],
)
register_case(
    "duplicate_keys",
    [("shop_events", 1, None, 2, 1), ("shop_products", 1, None, 2, 2)],
    [PURCHASE_EVENTS[0], PURCHASE_EVENTS[0] | {"received_ts": at(days=1)}],
    shop_products=[*PRODUCT_ROWS, (None,), (None,)],
)
register_case(
    "validate_raw_data",
    {
        "bad_user_refs": 1,
        "bad_session_refs": 1,
        "bad_product_refs": 1,
        "events_outside_session": 4,
        "incomplete_purchases": 1,
        "stray_purchase_fields": 1,
        "user_rows": 2,
        "product_rows": 3,
        "session_rows": 3,
        "event_rows": 4,
    }.items(),
    [*PURCHASE_EVENTS, did(1, "Purchase", None, quantity=1, product_id=None)],
    shop_users=[(1,), (None,)],
    shop_products=PRODUCT_ROWS,
    shop_sessions=[
        (1, 1, at(), at()),
        (1, 1, at(**ONE_MICROSECOND), None),
        (1, 1, None, at(days=-1)),
    ],
)

# Per user, (pre-period active days, outcome active days) is (0, 1), (1, 2), (0, 2) and (1, 3).
register_case(
    "pre_period_adjusted_lift",
    [
        ("active_days", 4, 1.0, 1.0, sqrt(0.5), 1.0, 0.0),
        ("purchased", 4, 0.0, 0.0, 0.0, 0.0, 0.0),
    ],
    [
        *(did(user, VIEW) for user in (1, 2, 3, 4)),
        did(1, "search", at(days=-14, microseconds=-1)),
        *(did(user, "search", at(days=-14)) for user in (2, 4)),
        *(
            did(user, "search", at(days=day))
            for user, day in ((1, 7), (2, 1), (3, 6), (4, 1), (4, 2))
        ),
    ],
    {1: C, 2: C, 3: T, 4: T},
)

# Users 0-7 cover each of the four arm combinations twice. Users 4-6 convert in the window; 7 does not.
TWO_EXPERIMENTS = {
    "events": [
        *(did(user, "search", at(hours=23)) for user in range(8)),
        *(did(user, BUY, at(hours=46 + (user == 7))) for user in range(4, 8)),
        did(8, "search", at(hours=24)),
    ],
    "experiment_plans": [
        (name, date(2023, 6, 1), date(2023, 6, 1), exposure_event, 0.5, 1)
        for name, exposure_event in (("a", "search"), ("b", "logout"))
    ],
    "experiment_assignments": [
        *((user, "a", user, T if user >= 4 else C, None) for user in range(9)),
        *((9 + user, "b", user, T if user % 2 else C, None) for user in range(8)),
    ],
}
_Z_SCORE = 0.75 / sqrt(3 / 8 * 5 / 8 / 2)
_EXPECTED_Z_TEST = (
    0.75,
    _Z_SCORE,
    erfc(_Z_SCORE / sqrt(2)),
    0.75 - 1.959963985 / 4,
    0.75 + 1.959963985 / 4,
)
register_case(
    "multi_experiment_readout",
    [
        ("a", 4, 4, 0.0, 0.75, *_EXPECTED_Z_TEST, "ship"),
        ("b", 0, 0, *[None] * 7, "do_not_ship"),
    ],
    **TWO_EXPERIMENTS,
)
register_case(
    "experiment_interactions",
    [("a", "b", 8, 1.0, 0.5, -0.5, 0.5, erfc(1 / sqrt(2))), ("b", "a", 0, *[None] * 5)],
    **TWO_EXPERIMENTS,
)
register_case(
    "purchase_attribution",
    [
        *(("first", "ad", 1.0, 30.0), ("first", None, 1.0, 0.0)),
        *(("last", "mail", 1.0, 30.0), ("last", None, 1.0, 0.0)),
        *(("linear", "ad", 1 / 3, 10.0), ("linear", "mail", 1 / 3, 10.0)),
        ("linear", None, 4 / 3, 10.0),
    ],
    [
        make_session_start(1, '"too early"', at(days=-7, microseconds=-1)),
        make_session_start(1, '"ad"', at(days=-7)),
        make_session_start(1, "7", at(days=-1)),
        did(1, BUY, quantity=3),
        make_session_start(1, '"first", "referrer": "mail"', at()),
        make_session_start(1, '"too late"', at(**ONE_MICROSECOND)),
        did(2, BUY, discount_amount=None),
    ],
)
register_case(
    "related_products",
    [
        (
            product,
            related,
            rank,
            1 + (product + related == 27),
            *session_counts,
            2.0 / max(session_counts),
        )
        for product in range(1, 15)
        for rank, related in enumerate(
            sorted(set(range(1, 15)) - {product}, key=lambda n: (product + n != 27, n))[
                :10
            ],
            1,
        )
        for session_counts in [(1 + (product > 12), 1 + (related > 12))]
    ],
    [
        *(did(1, VIEW, product_id=product) for product in [*range(1, 15), 1, None]),
        *(did(2, VIEW, product_id=product, session_id=1) for product in (13, 14)),
    ],
)
register_case(
    "guardrail_metrics",
    [(C, 0.0, 120.0, 0.0), (T, 1.0, None, 1.0)],
    FUNNEL_EVENTS,
    FUNNEL_ASSIGNMENTS,
    shop_sessions=SESSION_ROWS,
)
register_case(
    "conversion_by_engagement",
    [(C, 4, 1, 1, 1.0, 10.0), (C, 2, 1, 1, 1.0, 0.0), (T, 64, 1, 0, 0.0, 0.0)],
    FUNNEL_EVENTS + [did(3, "search")] * 200,
    FUNNEL_ASSIGNMENTS,
)
register_case(
    "search_length_profile",
    [(3, 2, 1, 1, 0.5), (None, 1, 1, 0, 0.0)],
    [
        *(
            did(1, "search", at(seconds=n), properties='{"query_len": 3}')
            for n in (-1, 0)
        ),
        did(1, "search", at(seconds=-1), properties='{"query_len": "3"}', session_id=2),
        did(1, VIEW),
    ],
)
register_case(
    "referrer_conversion",
    [("ad", 2, 1, 10.0, 0.5), (None, 1, 1, 10.0, 1.0)],
    [
        *(make_session_start(user, '"ad"', at()) for user in (1, 2)),
        make_session_start(1, '"a later one"', at(**ONE_MICROSECOND)),
        *(did(user, BUY) for user in (1, 3)),
    ],
)
register_case(
    "linked_user_clusters",
    [(1, 1, 3, C, True), (2, 1, 3, None, True), (3, 1, 3, T, True)],
    [
        did(user, VIEW, session_id=session)
        for user, session in ((1, 7), (2, 7), (2, 8), (3, 8), (4, 9))
    ],
    {1: C, 3: T},
)
register_case(
    "orphan_user_references",
    [("shop_sessions", None, 2)] * 2 + [("experiment_assignments", 1, 3)],
    arms={1: C, 3: C},
    shop_users=[(1,), (1,), (None,)],
    shop_sessions=[(1, 1), (None, 2), (None, 2), (4, None)],
)
register_case(
    "range_violations",
    [
        ("shop_events", 1, "quantity"),
        ("shop_events", 1, "discount_amount"),
        ("shop_products", 2, "base_price"),
        ("shop_sessions", 2, "session_end_ts"),
    ],
    [event(1, 1, VIEW, at(), price_paid=D(0), quantity=0, discount_amount=D("-0.01"))],
    shop_products=[(1, None, D(0)), (2, None, D("-0.01"))],
    shop_sessions=[
        (1, 1, at(), at()),
        (2, 1, at(**ONE_MICROSECOND), at()),
        (3, 1, at(), None),
    ],
)
register_case(
    "invalid_event_properties",
    [(0, ""), (1, "[1,]"), (2, "{} {}")],
    [
        event(n, 1, VIEW, at(), properties=text)
        for n, text in enumerate(
            ["", "[1,]", "{} {}", " 7\n", '{"a": 1, "a": []}', None]
        )
    ],
)
