"""Registry of boundary test cases and helpers for defining them."""

from datetime import datetime
from itertools import count

from tests.building import make_assignments, at, event

VIEW = "view_product"
CART = "add_to_cart"
CHECKOUT = "begin_checkout"
BUY = "purchase"
C = "control"
T = "treatment"
EXPERIMENT = "pdp_redesign_experiment"
ONE_MICROSECOND = {"microseconds": 1}

_id_counter = count(1)
CASES = {}


def did(user_id: int, event_type: str, event_ts: datetime = at(), **overrides) -> dict:
    return event(next(_id_counter), user_id, event_type, event_ts, **overrides)


def register_case(job: str, rows: list, events=(), arms=None, **tables) -> None:
    assignments = {"experiment_assignments": make_assignments(arms or {})}
    CASES[job] = rows, {"shop_events": list(events), **assignments, **tables}
