"""Job context that provides source tables, derived tables and output locations."""

from collections.abc import Sequence
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitmart.frames import map_columns
from splitmart.functions.times import timestamp_literal
from splitmart.operators import marts
from splitmart.operators.assignments import first_assignments
from splitmart.operators.cleaning import ARM_COLUMNS, normalize_events
from splitmart.operators.purchases import (
    build_purchase_ledger,
    compute_purchase_outcomes,
)
from splitmart.operators.staging import (
    to_source_table,
    clean_event_records,
    stage_sessions,
)
from splitmart.scaling.scratch import get_scratch_dir
from splitmart.scaling.sizing import materialize_with_stats
from splitmart.schemas import (
    ASSIGNMENTS,
    EVENTS,
    PRODUCTS,
    SESSIONS,
    SOURCE_TABLES,
    USERS,
    SourceTable,
)
from splitmart.settings import DEFAULTS, Events, Settings
from splitmart.sources.files import read_parquet
from splitmart.sources.folders import Folder
from splitmart.sources.journal import HighWaterMark
from splitmart.sources.lake import Lake
from splitmart.sources.landing import LandedFeeds
from splitmart.sources.landing_folder import read_landing_folder
from splitmart.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse


class ShopContext:
    """Access to one shop's data for a single run.

    ``data_dir`` holds a ``<table>.parquet`` file or folder for each source table, landed CSV files,
    or both. Tables are read or derived lazily, so a job only computes the ones it uses.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self._run_id = uuid4().hex
        self._opened: dict[str, DataFrame] = {}
        self._feeds: dict[str, LandedFeeds] = {}

    def source(self, table: SourceTable) -> DataFrame:
        """Return a typed, uncleaned source table from Parquet, falling back to its landed feed."""
        if table.name not in self._opened:
            reader = (
                self._from_parquet if self._has_table(table.name) else self._from_feed
            )
            self._opened[table.name] = reader(table)
        return self._opened[table.name]

    @property
    def raw_events(self) -> DataFrame:
        return self.source(EVENTS)

    @property
    def raw_sessions(self) -> DataFrame:
        return self.source(SESSIONS)

    @property
    def users(self) -> DataFrame:
        return self.source(USERS)

    @property
    def products(self) -> DataFrame:
        return self.source(PRODUCTS)

    @property
    def assignment_log(self) -> DataFrame:
        return self.source(ASSIGNMENTS)

    @cached_property
    def experiment_plans(self) -> DataFrame:
        return self._read("experiment_plans")

    def landed_lines(self, tables: Sequence[SourceTable] = SOURCE_TABLES) -> DataFrame:
        """Return the raw lines of the landed CSV files for ``tables``; may include other feeds."""
        paths = self.settings.landing.input_paths
        if not paths and self._has_table("landing_lines"):
            return self._landing_lines
        return read_landing_folder(self.spark, self.data_dir, tables, paths)

    def landed(self, tables: Sequence[SourceTable]) -> LandedFeeds:
        """Return the landed feeds for ``tables``, memoized so that a job parses them only once."""
        cache_key = " ".join(table.feed for table in tables)
        if cache_key not in self._feeds:
            lines = self.landed_lines(tables)
            self._feeds[cache_key] = LandedFeeds(lines, self.settings.landing, tables)
        return self._feeds[cache_key]

    def events_to_store(self, event_settings: Events) -> DataFrame:
        """Return the source events cleaned with ``event_settings``, keeping all source fields."""
        if self._has_table(EVENTS.name):
            return normalize_events(self.raw_events, event_settings)
        return clean_event_records(
            self.landed([EVENTS]).records(EVENTS), event_settings
        )

    @cached_property
    def events(self) -> DataFrame:
        """Clean events without variant columns, which are cheaper to join after aggregating."""
        return normalize_events(self.raw_events, self.settings.events)

    @property
    def in_first_load(self) -> Column:
        """Predicate that matches events received before ``calendar.loaded_until``."""
        return F.col("received_ts") < timestamp_literal(
            self.settings.calendar.loaded_until
        )

    @property
    def later_events(self) -> DataFrame:
        """Clean events received at or after ``calendar.loaded_until``."""
        return self.events.filter(~self.in_first_load)

    def events_since(self, watermark: HighWaterMark) -> DataFrame:
        """Return clean events received at or after ``watermark``, or ``later_events`` if unset."""
        start_ts = watermark.read() or self.settings.calendar.loaded_until
        return self.events.filter(F.col("received_ts") >= timestamp_literal(start_ts))

    @cached_property
    def sessions(self) -> DataFrame:
        """Staged sessions."""
        return stage_sessions(self.raw_sessions)

    @cached_property
    def arms(self) -> DataFrame:
        """The variant and experiment of each assigned user."""
        assignments = self.assignment_log.drop("assignment_ts")
        return first_assignments(assignments).select("user_id", *ARM_COLUMNS)

    @cached_property
    def exposure(self) -> DataFrame:
        """The time and session of each user's exposure.

        Materialized with size statistics so that a small result can be broadcast.
        """
        exposure_event = self.settings.experiment.exposure_event
        return materialize_with_stats(
            marts.build_user_exposure(self.events, exposure_event)
        )

    @cached_property
    def exposure_times(self) -> DataFrame:
        """The time of each user's exposure."""
        return materialize_with_stats(
            marts.exposure_times(self.events, self.settings.experiment.exposure_event)
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """The exposed users with their purchases."""
        event_settings = self.settings.events
        experiment = self.settings.experiment
        return build_purchase_ledger(
            self.events, event_settings, experiment.exposure_event
        )

    @cached_property
    def conversions(self) -> DataFrame:
        """Each exposed user's variant and purchase outcomes within the outcome window."""
        window_days = self.settings.experiment.outcome_window_days
        return marts.join_assignments(
            compute_purchase_outcomes(self.ledger, window_days), self.arms
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """The outcome mart without session durations, which avoids reading the sessions table."""
        event_settings = self.settings.events
        experiment = self.settings.experiment
        partial_outcomes = marts.compute_partial_outcomes(
            self.events, self.exposure, event_settings, experiment
        )
        return marts.join_assignments(
            marts.finalize_event_outcomes(partial_outcomes), self.arms
        )

    @cached_property
    def outcome_mart(self) -> DataFrame:
        """The outcome mart with all its columns."""
        event_settings = self.settings.events
        experiment = self.settings.experiment
        outcomes = marts.build_user_outcomes(
            self.events, self.sessions, self.exposure, event_settings, experiment
        )
        return marts.join_assignments(outcomes, self.arms)

    @cached_property
    def lake(self) -> Lake:
        root = self.settings.output_dir or get_scratch_dir(
            self.spark, "run", self._run_id
        )
        lake = Lake(self.spark, root, self.settings.landing.output_paths)
        # Concurrent steps must share the first instance because its tables track write state.
        return vars(self).setdefault("lake", lake)

    @cached_property
    def warehouse(self) -> Warehouse:
        publishing = self.settings.publishing
        if publishing.jdbc_url:
            return JdbcWarehouse(self.spark, publishing)
        run_suffix = "" if self.settings.output_dir else f"_{self._run_id}"
        return CatalogWarehouse(
            self.spark, publishing.database + run_suffix, self.lake.warehouse
        )

    @cached_property
    def _landing_lines(self) -> DataFrame:
        return self._read("landing_lines")

    def _from_parquet(self, table: SourceTable) -> DataFrame:
        landing = self.settings.landing
        required_columns = landing.required_columns.get(table.feed, table.essential)
        column_mapping = landing.names_of(table.feed)
        return map_columns(
            self._read(table.name), column_mapping, required_columns, table.name
        )

    def _from_feed(self, table: SourceTable) -> DataFrame:
        return to_source_table(
            self.landed([table]).records(table), table, self.settings
        )

    def _has_table(self, name: str) -> bool:
        return Folder(self.spark, self.data_dir).holds(f"{name}.parquet")

    def _read(self, name: str) -> DataFrame:
        return read_parquet(
            self.spark, f"{self.data_dir}/{name}.parquet", pathGlobFilter="*"
        )
