"""Lift test cases: four users per arm, with three treatment users converting within the window."""

from datetime import date
from hashlib import md5
from math import erfc, sqrt

from tests.boundaries.cases import BUY, VIEW, C, T, did, register_case
from tests.building import at

LIFT_INPUTS = {
    "events": [
        *(did(user, VIEW) for user in range(9)),
        *(did(user, BUY, at(days=3)) for user in (4, 5, 6, 8)),
        did(7, BUY, at(days=28)),
    ],
    "arms": {user: T if user >= 4 else C for user in range(8)} | {8: "Treatment"},
}

Z = 0.75 / sqrt(3 / 8 * 5 / 8 / 2)
MARGIN = 1.959963985 / 4
EXPECTED_LIFT = (
    4,
    4,
    0.0,
    0.75,
    0.75,
    Z,
    erfc(Z / sqrt(2)),
    0.75 - MARGIN,
    0.75 + MARGIN,
)
EXPECTED_LIFT_NO_BUYERS = (4, 4, 0.0, 0.0, 0.0, None, None, 0.0, 0.0)

register_case("ab_analysis", [EXPECTED_LIFT], **LIFT_INPUTS)
register_case("conversion_z_test", [EXPECTED_LIFT[2:7]], **LIFT_INPUTS)
register_case("conversion_lift_interval", [(0.75, *EXPECTED_LIFT[7:])], **LIFT_INPUTS)
register_case(
    "conversion_power", [(8, 0.75, (1.959963985 + 0.841621234) / 4, 7)], **LIFT_INPUTS
)
register_case(
    "segment_lift",
    [
        ("country", "DE", *EXPECTED_LIFT),
        ("device_type", None, *EXPECTED_LIFT),
        ("is_new_user", "false", *EXPECTED_LIFT),
    ],
    **LIFT_INPUTS,
    shop_users=[
        (user, None, country, None, country == "DE")
        for user in range(8)
        for country in ("de", "DE")
    ],
)
register_case(
    "cumulative_daily_lift",
    [
        (date(2023, 6, 1), *EXPECTED_LIFT_NO_BUYERS),
        (date(2023, 6, 4), *EXPECTED_LIFT),
        (date(2023, 6, 29), *EXPECTED_LIFT),
    ],
    **LIFT_INPUTS,
)
register_case(
    "outcome_window_sensitivity",
    [(days, *EXPECTED_LIFT_NO_BUYERS, 0.0, 0.0) for days in (1, 3)]
    + [(days, *EXPECTED_LIFT, 0.0, 7.5) for days in (7, 14, 28)],
    **LIFT_INPUTS,
)

# The 99th percentile of revenues 0, 0, 0 and 10 is 9.7.
register_case(
    "capped_revenue_lift",
    [
        (
            9.7,
            0.0,
            4.85,
            4.85,
            4.85,
            4.85 * -0.959963985,
            4.85 * 2.959963985,
            erfc(1 / sqrt(2)),
        )
    ],
    [*(did(user, VIEW) for user in range(4)), did(3, BUY)],
    {0: C, 1: C, 2: T, 3: T},
)
register_case(
    "sample_ratio_check",
    [
        ("a", 0, 16, 1.0, 4.0, erfc(4 / sqrt(2)), True),
        ("b", 1, 0, 0.0, None, None, False),
        ("c", 0, 0, None, None, None, False),
    ],
    experiment_plans=[
        (name, date.min, date.min, VIEW, share, 1)
        for name, share in zip("abc", (0.5, 1.0, 0.5))
    ],
    experiment_assignments=[
        *((user, " a", user, T) for user in range(16)),
        (20, "a", 0, C),
        (21, "b", 0, C),
    ],
)
register_case(
    "aa_test_calibration",
    [
        (trial, 1 - treated, treated, None, None, None, False)
        for trial in range(1, 101)
        for treated in [md5(f"aa{trial}:1".encode()).digest()[0] // 128]
    ],
    [did(1, VIEW), did(2, VIEW)],
    {1: C, 2: T},
)
