"""Run configuration: defaults, validation and loading from TOML."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date, datetime, timedelta
from math import isclose
from typing import Any

from splitmart.errors import SettingsError
from splitmart.schemas import OUTCOME_MART_SCHEMA

# Maps alternative event names to their canonical names.
EVENT_ALIASES = {
    "checkout_start": "begin_checkout",
    "checkout_begin": "begin_checkout",
    "addtocart": "add_to_cart",
    "pdp": "pdp_view",
}

# Maps source system headers to canonical column names.
HEADER_ALIASES = {
    "UID": "user_id",
    "created_ts": "signup_ts",
    "geo": "country",
    "price": "base_price",
    "group": "variant",
    "experiment_id": "experiment_name",
    "event_name": "event_type",
}

# Required columns per feed. A file missing any of them is rejected.
REQUIRED_COLUMNS = {
    "users": ("user_id",),
    "products": ("product_id",),
    "assignments": ("user_id", "variant"),
    "sessions": ("session_id",),
    "events": ("event_ts", "event_type", "session_id", "user_id"),
}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class Landing:
    """Options for reading landed CSV files. ``timestamp_formats`` are tried after ISO 8601.

    Per-feed entries in ``feed_header_names`` extend and override the shared ``header_names``.
    ``input_paths`` and ``output_paths`` set each feed's landing path and the path of its staged
    or clean table. Relative paths resolve against the data and output directories respectively.
    """

    header_names: Mapping[str, str] = field(default_factory=HEADER_ALIASES.copy)
    feed_header_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    input_paths: Mapping[str, str] = field(default_factory=dict)
    output_paths: Mapping[str, str] = field(default_factory=dict)
    required_columns: Mapping[str, tuple[str, ...]] = field(
        default_factory=REQUIRED_COLUMNS.copy
    )
    missing_marks: tuple[str, ...] = ("", "NA", "NaN", "null", "NULL")
    timestamp_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        configured_feeds = {
            *self.feed_header_names,
            *self.input_paths,
            *self.output_paths,
        }
        unknown_feeds = sorted(configured_feeds - set(REQUIRED_COLUMNS))
        _require(not unknown_feeds, f"unknown feeds: {', '.join(unknown_feeds)}")
        distinct_paths = {path.strip("/.") for path in self.output_paths.values()} - {
            ""
        }
        _require(
            len(distinct_paths) == len(self.output_paths),
            "each feed needs its own output path",
        )

    def names_of(self, feed: str) -> dict[str, str]:
        """Return the mapping from source headers to column names for a feed."""
        return {**self.header_names, **self.feed_header_names.get(feed, {})}


@dataclass(frozen=True)
class Events:
    """Canonical funnel event names and the rules for normalising raw events.

    ``price_basis`` specifies whether ``price_paid`` is the unit price before discount or the
    order line total after discount.
    """

    session_start: str = "session_start"
    search: str = "search"
    view: str = "view_product"
    add_to_cart: str = "add_to_cart"
    begin_checkout: str = "begin_checkout"
    purchase: str = "purchase"
    aliases: Mapping[str, str] = field(default_factory=EVENT_ALIASES.copy)
    price_basis: str = "unit_price"

    def __post_init__(self) -> None:
        _require(
            self.price_basis in ("unit_price", "line_total"),
            "events.price_basis must be unit_price or line_total",
        )

    @property
    def funnel(self) -> tuple[str, str, str, str]:
        return self.view, self.add_to_cart, self.begin_checkout, self.purchase


@dataclass(frozen=True)
class Experiment:
    """The experiment analysed by the marts and readouts. Both dates are inclusive."""

    name: str = "pdp_redesign_experiment"
    start_date: date = date(2023, 6, 1)
    end_date: date = date(2023, 6, 21)
    exposure_event: str = "view_product"
    control: str = "control"
    treatment: str = "treatment"
    traffic_split: Mapping[str, float] = field(
        default_factory=lambda: {"control": 0.5, "treatment": 0.5}
    )
    outcome_window_days: int = 7
    retention_day: int = 7
    alpha: float = 0.05

    def __post_init__(self) -> None:
        shares = self.traffic_split.values()
        _require(
            isclose(sum(shares), 1) and min(shares) >= 0,
            "experiment.traffic_split must be shares that add up to 1",
        )
        _require(
            self.control != self.treatment, "experiment arms must have different labels"
        )
        _require(self.start_date <= self.end_date, "experiment ends before it starts")
        _require(
            self.outcome_window_days > 0,
            "experiment.outcome_window_days must be positive",
        )
        _require(0 < self.alpha < 1, "experiment.alpha must lie between 0 and 1")

    @property
    def arms(self) -> dict[str, str]:
        """The variant labels of the control and treatment arms."""
        return {"control": self.control, "treatment": self.treatment}


@dataclass(frozen=True)
class Metric:
    """A scorecard metric: the mean of one column of the outcome mart."""

    name: str
    role: str
    column: str

    def __post_init__(self) -> None:
        _require(
            self.column in OUTCOME_MART_SCHEMA,
            f"the outcome mart has no column {self.column}",
        )


# Default scorecard: primary, secondary and guardrail metrics.
METRICS = (
    Metric("purchase_conversion_rate", "primary", "purchased"),
    Metric("add_to_cart_rate", "secondary", "add_to_cart"),
    Metric("revenue_per_user", "secondary", "revenue"),
    Metric("bounce_rate", "guardrail", "bounce"),
    Metric("avg_session_duration", "guardrail", "avg_session_duration_seconds"),
    Metric("d7_retention", "guardrail", "retained_7d"),
)


@dataclass(frozen=True)
class Analysis:
    """Parameters and thresholds for the supplementary reports and readouts."""

    window_lengths: tuple[int, ...] = (1, 3, 7, 14, 28)
    engagement_bands: tuple[int, ...] = (1, 2, 4, 8, 16, 32, 64)
    segment_dimensions: tuple[str, ...] = ("country", "device_type", "is_new_user")
    retention_days: int = 28
    lookback_days: int = 14
    revenue_cap_share: float = 0.99
    power: float = 0.8
    aa_trials: int = 100
    bootstrap_replicates: int = 1000
    seed: int = 42
    engagement_segments: int = 5
    top_products: int = 10
    attribution_days: int = 7


@dataclass(frozen=True)
class Timeouts:
    """Timeouts for visits, carts and checkouts, and the maximum event delivery delay."""

    visit: timedelta = timedelta(minutes=30)
    cart: timedelta = timedelta(hours=24)
    checkout: timedelta = timedelta(minutes=30)
    delivery: timedelta = timedelta(hours=2)


@dataclass(frozen=True)
class Calendar:
    """Cutoff dates used to split the data.

    Records received before ``loaded_until`` form the initial load of an incremental table. Users
    exposed before ``trained_until`` form the training set of the propensity model.
    """

    data_start: date = date(2023, 1, 1)
    new_user_days: int = 30
    loaded_until: datetime = datetime(2023, 7, 1)
    trained_until: datetime = datetime(2023, 6, 15)


@dataclass(frozen=True)
class Backfill:
    """The inclusive date range to reprocess, and the event alias overrides to apply to it."""

    first_day: date = date(2023, 6, 1)
    last_day: date = date(2023, 6, 21)
    aliases: Mapping[str, str] = field(default_factory=lambda: {"pdp": "view_product"})


@dataclass(frozen=True)
class Publishing:
    """Where tables are published: over JDBC if ``jdbc_url`` is set, else in Spark's catalog."""

    database: str = "splitmart"
    jdbc_url: str | None = field(default=None, repr=False)
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 2000
    connections: int = 16


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a run.

    Without ``output_dir``, a job writes to a new directory under ``spark.checkpoint.dir`` and
    publishes to a new database, so a trial run never overwrites production tables.
    """

    output_dir: str | None = None
    target_file_bytes: int = 128 * 2**20
    landing: Landing = field(default_factory=Landing)
    events: Events = field(default_factory=Events)
    experiment: Experiment = field(default_factory=Experiment)
    metrics: tuple[Metric, ...] = METRICS
    analysis: Analysis = field(default_factory=Analysis)
    timeouts: Timeouts = field(default_factory=Timeouts)
    calendar: Calendar = field(default_factory=Calendar)
    backfill: Backfill = field(default_factory=Backfill)
    publishing: Publishing = field(default_factory=Publishing)


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Load TOML settings over the defaults, raising on unknown keys or invalid values."""
    try:
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error
    if "metrics" in overrides:
        overrides["metrics"] = [
            _parse_metric(metric) for metric in overrides["metrics"]
        ]
    return _apply_overrides(DEFAULTS, overrides)


def _parse_metric(values: Mapping[str, str]) -> Metric:
    _require(
        set(values) == {"name", "role", "column"},
        "a metric needs a name, role and column",
    )
    return Metric(**values)


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = sorted(
        set(overrides) - {setting.name for setting in fields(section)}
    )
    _require(not unknown_keys, f"unknown settings: {', '.join(unknown_keys)}")
    changes = {
        name: _parse_setting(name, getattr(section, name), overrides[name])
        for name in overrides
    }
    return replace(section, **changes)


def _parse_setting(name: str, default: Any, value: Any) -> Any:
    """Parse a TOML value as the type of its default. Durations are given in minutes."""
    if is_dataclass(default) and isinstance(value, dict):
        return _apply_overrides(default, value)
    if isinstance(default, timedelta) and isinstance(value, int | float):
        return timedelta(minutes=value)
    expected_type = str if default is None else type(default)
    _require(
        type(_lists_to_tuples(value)) is expected_type,
        f"the setting {name} must be of type {expected_type.__name__}",
    )
    return _lists_to_tuples(value)


def _lists_to_tuples(value: Any) -> Any:
    """Convert lists to tuples, recursing into dicts."""
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(value) if isinstance(value, list) else value
