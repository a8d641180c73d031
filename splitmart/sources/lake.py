"""Table locations under the data lake's output folder."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from splitmart.sources.files import DatePartitionedTable
from splitmart.sources.folders import Folder, resolve_path
from splitmart.sources.journal import HighWaterMark
from splitmart.sources.keyed_table import KeyedTable


class Lake:
    """Directory layout of an output folder. ``feed_paths`` overrides the staging path per feed."""

    def __init__(self, spark: SparkSession, root: str, feed_paths: Mapping[str, str]):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self._feed_paths = {"events": "events/clean", **feed_paths}
        self.clean_events = DatePartitionedTable(spark, self.staged("events"))
        self.current_events = DatePartitionedTable(
            spark, f"{self.root}/current/events", "zstd"
        )
        self.current_sessions = DatePartitionedTable(
            spark, f"{self.root}/current/sessions", "zstd"
        )
        self.unique_events = DatePartitionedTable(spark, f"{self.root}/events/unique")
        self.event_batches = f"{self.root}/events/batches"
        self.event_export = f"{self.root}/exports/events"
        self.quarantine = f"{self.root}/quarantine/lines"
        self.warehouse = f"{self.root}/warehouse"

    def staged(self, feed: str) -> str:
        return resolve_path(self.root, self._feed_paths.get(feed, f"staged/{feed}"))

    def load_mark(self, table_name: str) -> HighWaterMark:
        return HighWaterMark(self.spark, f"{self.root}/progress/{table_name}")

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def rejected(self, table_name: str) -> str:
        return f"{self.root}/quarantine/{table_name}"

    def planned_assignments(self, experiment_name: str) -> str:
        return f"{self.root}/experiments/{experiment_name}/assignments"

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    @cached_property
    def users(self) -> KeyedTable:
        return self._by_user("current/users")

    @cached_property
    def assignments(self) -> KeyedTable:
        return self._by_user("current/assignments")

    @cached_property
    def user_exposure(self) -> KeyedTable:
        return self._by_user("marts/user_exposure")

    @cached_property
    def user_outcomes(self) -> KeyedTable:
        return self._by_user("marts/user_outcomes")

    @cached_property
    def stale_users(self) -> KeyedTable:
        """Users whose mart rows an in-progress merge has yet to recompute."""
        return self._by_user("progress/stale_users")

    @cached_property
    def applied_files(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/progress/applied_files", ["feed", "file_name"]
        )

    def _by_user(self, relative_path: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{relative_path}", ["user_id"])
