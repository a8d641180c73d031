"""Synthetic shop data with a wide range of frequent data quality issues.

Timestamps come from a small set of values, so ties and exact window boundaries are common. The
data is skewed: one user, one session and one duplicated row each account for a large share of the
events.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from splitmart.schemas import SOURCE_TABLES
from tests.building import at, landed

GUEST, KIOSK = 2**60 + 1, 2**60 + 2
USER_IDS = [GUEST, -5, *range(1, 120)]
EXPERIMENTS = ["pdp_redesign_experiment"] * 4 + [
    "banner",
    " banner\t",
    "Ünplanned",
    "",
    None,
]
VARIANTS = ["control", "treatment"] * 6 + [
    "\xa0control",
    "Control",
    'a "b"\\\n\x01é',
    "",
    None,
]
EVENT_TYPES = [
    *["view_product", "add_to_cart", "begin_checkout", "purchase", "search"] * 4,
    *["view_product"] * 8,
    *[
        "session_start",
        "logout",
        " View Product\x85",
        "PDP",
        "pdp_view",
        "AddToCart",
        "ÉVALUER",
    ],
    *["checkout_start", "Purchase ", "view  product", "", " ", None],
]
AMOUNTS = [None, *map(Decimal, ["0", "-3.50", "5", "19.99", "19.99", "250.05"])]
PROPERTIES = [
    *[
        None,
        "",
        " ",
        "12",
        "[3, 8]",
        "{}",
        '"text"',
        "NA",
        "\\N",
        "a\r\nb",
        '"',
        "#x",
        "a,b\\",
    ],
    *[
        '{"query_len": 3}',
        ' {"query_len":\n4}',
        '{"query_len": "7"}',
        '{"query_len": 4.0}',
    ],
    *['{"query_len": 1, "query_len": 2}', '{"query_len": 5,}', '{"query_len": 5} x'],
    *['{"a": {"query_len": 5}}', '{"query_len": 3000000000}', "{'query_len': 5}"],
    *[
        '{"referrer": "mail"}',
        '{"referrer": 7}',
        '{"referrer": "ma',
        '{"query_len": NaN}',
    ],
]
MALFORMED_FIELDS = [
    *[
        "",
        "NA",
        '"null"',
        " NA",
        "17.0",
        "+17",
        " 0017\xa0",
        "41.5",
        "17.",
        "guest",
        "1e3",
    ],
    *[
        "9223372036854775808",
        "3.995",
        "-2.7",
        "$12.40",
        '"12,40"',
        "99999999.995",
        "TRUE",
        "maybe",
    ],
    *[
        "2023-06-02",
        "2023-06-02T03:04:05.5",
        "2023-02-30",
        "2023-06-02 24:00:00",
        "06/02/2023",
    ],
]


def generate_dirty_tables(seed: int) -> dict[str, list]:
    """Generate rows for all source tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def random_ts():
        day = choice([-15, -14, -1, 0, 0, 1, 6, 7, 8, 14, 20, 21, 28, 29, 31])
        return at(
            days=day,
            minutes=choice([0, 0, 10, 30, 60]),
            microseconds=choice([0, 0, 0, 1, -1]),
        )

    def random_user_id():
        return maybe_null(GUEST if rng.random() < 0.35 else choice(USER_IDS))

    def random_session_id(user_id):
        if rng.random() < (0.6 if user_id == GUEST else 0.01):
            return KIOSK
        return maybe_null((user_id or 0) % 1000 * 3 + choice([0, 0, 1] * 12 + [3]))

    def random_device():
        return maybe_null(choice(["mobile", "desktop"] * 8 + ["Mobile", ""]))

    def make_event(event_id):
        user_id, event_ts = random_user_id(), random_ts()
        delay = timedelta(
            hours=choice([0, 0, 2, 3, 700]), microseconds=rng.randrange(-1, 2)
        )
        ids = (
            user_id,
            random_session_id(user_id),
            maybe_null(choice([1, 1, 1, 2, *range(30)])),
        )
        amounts = choice(AMOUNTS), choice([None, 0, 1, 1, 2]), choice(AMOUNTS)
        return (
            event_id,
            maybe_null(event_ts),
            *ids,
            choice(EVENT_TYPES),
            *amounts,
            choice(PROPERTIES),
            event_ts + delay,
        )

    def make_session():
        user_id = random_user_id()
        return (
            random_session_id(user_id),
            user_id,
            maybe_null(random_ts()),
            maybe_null(random_ts()),
            random_device(),
        )

    def make_user():
        country = maybe_null(choice(["US", "us", "DE ", "Österreich", ""]))
        return (
            maybe_null(choice(USER_IDS)),
            maybe_null(random_ts()),
            country,
            random_device(),
            maybe_null(rng.random() < 0.4),
        )

    def make_product():
        category = maybe_null(
            choice(["Audio"] * 5 + ["Décor", 'Screens 27"', "Toys, Games", ""])
        )
        return maybe_null(rng.randrange(25)), category, choice(AMOUNTS)

    def make_assignment(seq):
        return (
            seq,
            choice(EXPERIMENTS),
            random_user_id(),
            choice(VARIANTS),
            maybe_null(random_ts()),
        )

    raw_events = [make_event(rng.randrange(1000)) for _ in range(1200)]
    events = list({(row[0], row[-1]): row for row in raw_events}.values())
    duplicate_event = (
        5000,
        at(),
        GUEST,
        KIOSK,
        1,
        "add_to_cart",
        None,
        None,
        None,
        None,
        at(),
    )
    row_factories = {
        "users": make_user,
        "products": make_product,
        "sessions": make_session,
        "assignments": lambda: make_assignment(0)[1:],
        "events": lambda: make_event(rng.randrange(300))[:-1],
    }
    return {
        "shop_events": rng.sample(
            [*events, *events[:50], *[duplicate_event] * 400], len(events) + 450
        ),
        "shop_sessions": [make_session() for _ in range(300)] * 2,
        "shop_users": [make_user() for _ in range(200)],
        "shop_products": [make_product() for _ in range(50)],
        "experiment_assignments": [
            make_assignment(seq) for seq in rng.sample(range(500), 500)
        ],
        "experiment_plans": [
            (
                EXPERIMENTS[0],
                date(2023, 6, 1),
                date(2023, 6, 21),
                "view_product",
                0.5,
                7,
            ),
            ("banner", date(2023, 5, 31), date(2023, 6, 8), "view_product", 0.1, 1),
            ("Ünplanned", date(2023, 5, 1), date(2023, 7, 1), "purchase", 1.0, 0),
            ("not_started", date(2024, 1, 1), date(2024, 2, 1), "search", 0.5, 7),
        ],
        "landing_lines": _landing_lines(rng, row_factories),
    }


def _landing_lines(rng: random.Random, row_factories: dict) -> list[tuple]:
    """Generate the lines of deliberately malformed CSV files for each feed, with varying headers."""
    column_aliases = {
        "user_id": "UID",
        "variant": '"group"',
        "event_type": "event_name",
    }
    files = {"returns-1.csv": "user_id\n1", "users-0.csv": 'user"id\n1'}
    for table in SOURCE_TABLES:
        columns = list(table.feed_columns)
        headers = [
            columns,
            rng.sample(columns, len(columns)) + ["note", columns[0], "note"],
        ]
        headers += [
            [name for name in columns if name != omitted] for omitted in columns
        ]
        for file_number, header in enumerate(headers, 1):
            lines = [
                ",".join(
                    column_aliases.get(name, name) if file_number % 2 else name
                    for name in header
                )
            ]
            for _ in range(60):
                row = dict(zip(columns, row_factories[table.feed]()))
                line = ",".join(
                    _format_csv_field(rng, row.pop(name, "other")) for name in header
                )
                malformed_lines = [
                    "",
                    line[: len(line) // 2],
                    line + ",x",
                    line + '"',
                    lines[0],
                ]
                lines.append(
                    rng.choice(malformed_lines) if rng.random() < 0.1 else line
                )
            files[f"{table.feed}-{file_number}.csv"] = "\n".join(lines)
    return [*landed(files), (10**6, "events", "events-headless.csv", 2, "1,2,3")]


def _format_csv_field(rng: random.Random, value: object) -> str:
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_FIELDS)
    text = "" if value is None else " ".join(str(value).splitlines())
    needs_quotes = '"' in text or "," in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text
