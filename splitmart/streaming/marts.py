"""Streaming tables for the marts and the checkout funnel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.frames import union_batches
from splitmart.functions.times import event_date, interval_literal
from splitmart.operators import marts
from splitmart.operators.cleaning import normalize_events
from splitmart.operators.journeys import (
    JOURNEY_KEYS,
    checkout_completion,
    select_product_events,
)
from splitmart.operators.marts import EXPOSURE_ORDER
from splitmart.operators.merging import (
    prune_history,
    filter_by_users,
    filter_affected_rows,
)
from splitmart.plans.shop import ShopContext
from splitmart.scaling.ordering import get_first_row_per_key
from splitmart.scaling.sizing import materialize_with_stats, stored
from splitmart.schemas import EXPOSURE_MART_SCHEMA, OUTCOME_MART_SCHEMA
from splitmart.sources.keyed_table import KeyedTable
from splitmart.streaming.runtime import BatchLog, StreamingTable

EXPOSURE_COLUMNS = ["user_id", *EXPOSURE_ORDER]


def get_batch_users(batch: DataFrame) -> DataFrame:
    """Return a batch's distinct users, with size stats so filtering by them can avoid a shuffle."""
    return materialize_with_stats(batch.select("user_id").distinct())


def get_earliest_exposures(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each user's first exposure, with ``is_new`` set if it is not the existing one."""
    combined = union_batches(
        candidates.select(*EXPOSURE_COLUMNS, F.lit(True).alias("is_new")),
        existing.select(*EXPOSURE_COLUMNS, F.lit(False).alias("is_new")),
    )
    return get_first_row_per_key(combined, ["user_id"], [*EXPOSURE_ORDER, "is_new"])


class FirstExposureTable(StreamingTable):
    """The exposure mart, corrected whenever an earlier view arrives late."""

    name = "first_exposure"

    def __init__(self, shop: ShopContext):
        super().__init__(shop)
        self.output = KeyedTable(self.spark, f"{self.folder}/table", ["user_id"])

    def prepare(self, incoming: DataFrame) -> DataFrame:
        events = normalize_events(incoming, self.settings.events)
        return marts.select_exposure_candidates(
            events, self.settings.experiment.exposure_event
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        users = get_batch_users(batch)
        existing = batch.limit(0)
        if batch_id > 0:
            existing = filter_by_users(self.output.read(), users)
        changed = (
            get_earliest_exposures(batch, existing)
            .filter("is_new")
            .select(*EXPOSURE_COLUMNS)
        )
        self.output.upsert(
            marts.join_assignments(changed, filter_by_users(self.arms, users)), batch_id
        )

    def read(self) -> DataFrame:
        return self.output.read().select(*EXPOSURE_MART_SCHEMA)


class UserOutcomesTable(StreamingTable):
    """The outcome mart without session durations.

    While a user's exposure is unchanged, each batch is merged into the stored partial aggregates.
    A new or earlier exposure shifts the outcome window, so that user's aggregates are recomputed
    from an event history that stores only the required columns.
    """

    name = "user_outcomes"

    def __init__(self, shop: ShopContext):
        super().__init__(shop)
        self.history = BatchLog(self.spark, f"{self.folder}/history")
        self.output = KeyedTable(self.spark, f"{self.folder}/table", ["user_id"])

    def prepare(self, incoming: DataFrame) -> DataFrame:
        events = normalize_events(incoming, self.settings.events)
        return events.select("event_id", *marts.EVENT_COLUMNS, "net_revenue", "dt")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self.history.append(batch, batch_id)
        candidates = marts.select_exposure_candidates(
            new_events, self.settings.experiment.exposure_event
        )
        users = get_batch_users(new_events)
        if batch_id == 0:
            partial_outcomes = self._tallies(
                new_events,
                get_first_row_per_key(candidates, ["user_id"], EXPOSURE_ORDER),
            )
        else:
            existing = stored(filter_by_users(self.output.read(), users))
            history = self.history.read(before=batch_id)
            partial_outcomes = self._updated_tallies(
                new_events, candidates, existing, history
            )
        self.output.upsert(
            marts.join_assignments(partial_outcomes, filter_by_users(self.arms, users)),
            batch_id,
        )

    def read(self) -> DataFrame:
        outcomes = marts.finalize_event_outcomes(self.output.read())
        return outcomes.select(
            *(name for name in OUTCOME_MART_SCHEMA if name in outcomes.columns)
        )

    def _updated_tallies(
        self,
        new_events: DataFrame,
        candidates: DataFrame,
        existing: DataFrame,
        history: DataFrame,
    ) -> DataFrame:
        exposures = stored(get_earliest_exposures(candidates, existing))
        changed_exposures = exposures.filter("is_new")
        start_date = event_date(F.col("exposure_ts"))
        pruned_history = prune_history(
            history, changed_exposures, dt=start_date, session_id="exposure_session_id"
        )
        events_to_reprocess = filter_by_users(
            pruned_history, changed_exposures.select("user_id")
        )
        retained_outcomes = existing.join(
            exposures.filter("NOT is_new"), "user_id", "left_semi"
        )
        new_outcomes = self._tallies(
            new_events.unionByName(events_to_reprocess), exposures
        )
        return marts.merge_partial_outcomes(
            union_batches(new_outcomes, retained_outcomes), EXPOSURE_COLUMNS
        )

    def _tallies(self, events: DataFrame, exposures: DataFrame) -> DataFrame:
        event_names = self.settings.events
        experiment = self.settings.experiment
        return marts.compute_partial_outcomes(
            events, exposures.select(*EXPOSURE_COLUMNS), event_names, experiment
        )


class CheckoutCompletionTable(StreamingTable):
    """Checkouts matched to the purchases that complete them, regardless of arrival order."""

    name = "checkout_completion"

    def __init__(self, shop: ShopContext):
        super().__init__(shop)
        self.history = BatchLog(self.spark, f"{self.folder}/history")
        self.output = KeyedTable(
            self.spark, f"{self.folder}/table", [*JOURNEY_KEYS, "checkout_ts"]
        )

    def prepare(self, incoming: DataFrame) -> DataFrame:
        event_names = self.settings.events
        events = normalize_events(incoming, event_names)
        funnel_events = select_product_events(
            events, event_names.begin_checkout, event_names.purchase
        )
        return funnel_events.withColumn("dt", event_date(F.col("event_ts")))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self.history.append(batch, batch_id)
        event_names = self.settings.events
        timeout = self.settings.timeouts.checkout
        start_date = event_date(F.col("event_ts") - interval_literal(timeout))
        pruned_history = prune_history(self.history.read(), new_events, dt=start_date)
        matched = checkout_completion(
            filter_affected_rows(pruned_history, new_events, JOURNEY_KEYS),
            event_names,
            timeout,
        )
        self.output.upsert(matched, batch_id)

    def read(self) -> DataFrame:
        return self.output.read()
