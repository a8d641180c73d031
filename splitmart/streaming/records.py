"""Event-level and session-level streaming tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitmart.frames import union_batches
from splitmart.operators.cleaning import attach_variant, normalize_events
from splitmart.operators.merging import (
    current_sessions,
    deduplicate_deliveries,
    prune_history,
    filter_affected_rows,
    filter_new_events,
)
from splitmart.operators.staging import stage_sessions
from splitmart.plans.shop import ShopContext
from splitmart.schemas import CLEAN_EVENT_COLUMNS, SESSIONS
from splitmart.sources.keyed_table import KeyedTable
from splitmart.streaming.runtime import BatchLog, StreamingTable


class CleanEventsTable(StreamingTable):
    """Clean events partitioned by date. Late events go to the partition for their event date."""

    name = "clean_events"

    def __init__(self, shop: ShopContext):
        super().__init__(shop)
        self.output = BatchLog(self.spark, f"{self.folder}/table")

    def prepare(self, incoming: DataFrame) -> DataFrame:
        return normalize_events(incoming, self.settings.events)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.output.append_by_day(attach_variant(batch, self.arms), batch_id)

    def read(self) -> DataFrame:
        return self.output.read().select(*CLEAN_EVENT_COLUMNS, "received_ts")


class DeduplicatedEventsTable(StreamingTable):
    """Raw events deduplicated to their first delivery. Batches must be applied in arrival order."""

    name = "unique_events"

    def __init__(self, shop: ShopContext):
        super().__init__(shop)
        self.output = BatchLog(self.spark, f"{self.folder}/table")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.output.append(deduplicate_deliveries(batch), batch_id)
        else:
            self.output.append(
                filter_new_events(batch, self.output.read(before=batch_id)), batch_id
            )

    def read(self) -> DataFrame:
        return self.output.read()


class CurrentSessionsTable(StreamingTable):
    """The latest record for each session. A stale update never overwrites a newer record."""

    name = "current_sessions"
    source = SESSIONS

    def __init__(self, shop: ShopContext):
        super().__init__(shop)
        self.output = KeyedTable(self.spark, f"{self.folder}/table", ["session_id"])

    def prepare(self, incoming: DataFrame) -> DataFrame:
        return incoming.withColumn("report_count", F.lit(1))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        session_records = batch
        if batch_id > 0:
            existing = prune_history(self.output.read(), batch, session_id="session_id")
            session_records = union_batches(
                batch, filter_affected_rows(existing, batch, ["session_id"])
            )
        self.output.upsert(stage_sessions(current_sessions(session_records)), batch_id)

    def read(self) -> DataFrame:
        columns = *SESSIONS.columns, "session_duration_seconds", "report_count"
        return self.output.read().select(*columns)
