"""Source table schemas with their warehouse constraints, and the mart schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

ID_TYPE = "bigint"
TIMESTAMP_TYPE = "timestamp_ntz"
MONEY_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(22,2)"

# Allowed values for the warehouse's categorical columns.
DEVICE_TYPES = ("mobile", "desktop")
VARIANTS = ("control", "treatment")
EVENT_TYPES = (
    "session_start",
    "view_home",
    "search",
    "view_product",
    "add_to_cart",
    "begin_checkout",
    "purchase",
    "logout",
)


@dataclass(frozen=True)
class SourceTable:
    """Schema and constraints of a source table.

    Attributes:
        feed: the name of the corresponding CSV feed.
        columns: the data type of each column. The first column identifies a row in audits.
        essential: columns that must be populated for a row to be usable.
        log_columns: ingestion metadata columns, which are not present in feeds.
        ranges: check constraints, mapping a column to a SQL condition that must not be false.
        parents: foreign keys, mapping a column to the table it references.
    """

    name: str
    feed: str
    columns: Mapping[str, str]
    primary_key: tuple[str, ...]
    essential: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    log_columns: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def row_id(self) -> str:
        return next(iter(self.columns))

    @property
    def feed_columns(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.log_columns
        }

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


USERS = SourceTable(
    name="shop_users",
    feed="users",
    columns={
        "user_id": ID_TYPE,
        "signup_ts": TIMESTAMP_TYPE,
        "country": "string",
        "device_type": "string",
        "is_new_user": "boolean",
    },
    primary_key=("user_id",),
    essential=("user_id",),
    domains={"device_type": DEVICE_TYPES},
)

PRODUCTS = SourceTable(
    name="shop_products",
    feed="products",
    columns={"product_id": ID_TYPE, "category": "string", "base_price": MONEY_TYPE},
    primary_key=("product_id",),
    essential=("product_id",),
    ranges={"base_price": "base_price >= 0"},
)

ASSIGNMENTS = SourceTable(
    name="experiment_assignments",
    feed="assignments",
    columns={
        "assignment_seq": ID_TYPE,
        "experiment_name": "string",
        "user_id": ID_TYPE,
        "variant": "string",
        "assignment_ts": TIMESTAMP_TYPE,
    },
    primary_key=("user_id", "experiment_name"),
    essential=("user_id",),
    log_columns=("assignment_seq",),
    domains={"variant": VARIANTS},
    parents={"user_id": USERS.name},
)

SESSIONS = SourceTable(
    name="shop_sessions",
    feed="sessions",
    columns={
        "session_id": ID_TYPE,
        "user_id": ID_TYPE,
        "session_start_ts": TIMESTAMP_TYPE,
        "session_end_ts": TIMESTAMP_TYPE,
        "device_type": "string",
    },
    primary_key=("session_id",),
    essential=("session_id",),
    domains={"device_type": DEVICE_TYPES},
    ranges={"session_end_ts": "session_end_ts >= session_start_ts"},
    parents={"user_id": USERS.name},
)

EVENTS = SourceTable(
    name="shop_events",
    feed="events",
    columns={
        "event_id": ID_TYPE,
        "event_ts": TIMESTAMP_TYPE,
        "user_id": ID_TYPE,
        "session_id": ID_TYPE,
        "product_id": ID_TYPE,
        "event_type": "string",
        "price_paid": MONEY_TYPE,
        "quantity": "int",
        "discount_amount": MONEY_TYPE,
        "properties": "string",
        "received_ts": TIMESTAMP_TYPE,
    },
    primary_key=("event_id",),
    essential=("event_ts", "user_id", "session_id"),
    nullable=("product_id", "price_paid", "quantity", "discount_amount", "properties"),
    log_columns=("received_ts",),
    json_columns=("properties",),
    domains={"event_type": EVENT_TYPES},
    ranges={
        "price_paid": "price_paid >= 0",
        "quantity": "quantity > 0",
        "discount_amount": "discount_amount >= 0",
    },
    parents={
        "user_id": USERS.name,
        "session_id": SESSIONS.name,
        "product_id": PRODUCTS.name,
    },
)

# In dependency order: parent tables come before the tables that reference them.
SOURCE_TABLES = (USERS, PRODUCTS, ASSIGNMENTS, SESSIONS, EVENTS)

CLEAN_EVENT_COLUMNS = (
    *("event_name" if name == "event_type" else name for name in EVENTS.feed_columns),
    *("variant", "experiment_id", "net_revenue", "dt"),
)

EXPOSURE_MART_SCHEMA = {
    "experiment_id": "string",
    "user_id": ID_TYPE,
    "variant": "string",
    "exposure_ts": TIMESTAMP_TYPE,
    "exposure_session_id": ID_TYPE,
}

OUTCOME_MART_SCHEMA = {
    "experiment_id": "string",
    "user_id": ID_TYPE,
    "variant": "string",
    "exposure_ts": TIMESTAMP_TYPE,
    "add_to_cart": "int",
    "begin_checkout": "int",
    "purchased": "int",
    "revenue": "double",
    "events_in_window": "bigint",
    "events_in_exposure_session": "bigint",
    "bounce": "int",
    "avg_session_duration_seconds": "double",
    "retained_7d": "int",
}
