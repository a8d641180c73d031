"""Metadata persisted between runs, such as a table's high-water mark."""

import json
from datetime import datetime

from pyspark.sql import SparkSession

from splitmart.sources.folders import Folder


class Journal:
    """An append-only log of numbered JSON files. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._drafts = Folder(spark, f"{path}/drafts")

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        file_names = self._names()
        return json.loads(self._folder.read_text(file_names[-1])) if file_names else {}

    def append(self, **entry: object) -> None:
        file_name = f"{len(self._names()):012d}.json"
        self._drafts.write_text(file_name, json.dumps(entry))
        self._drafts.hand_over(file_name, self._folder)

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]


class HighWaterMark:
    """Tracks the latest arrival timestamp loaded into a table."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    def read(self) -> datetime | None:
        loaded_until = self._journal.last().get("loaded_until")
        return datetime.fromisoformat(loaded_until) if loaded_until else None

    def advance(self, loaded_until: datetime | None) -> None:
        """Advance the mark after a load is written. An empty load (``None``) leaves it unchanged."""
        if loaded_until:
            self._journal.append(loaded_until=loaded_until.isoformat())

    def forget(self) -> None:
        """Reset the mark. Call this before a full rebuild of the table."""
        if self.read():
            self._journal.append()
