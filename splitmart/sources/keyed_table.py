"""Crash-safe upserts on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitmart.errors import MissingDataError
from splitmart.frames import union_batches
from splitmart.scaling.ordering import get_first_row_per_key
from splitmart.sources.folders import Folder

# Deltas are compacted after this many upserts to keep reads cheap. The full table is rewritten
# once they reach this fraction of its size, so write cost stays proportional to the changes.
MAX_PENDING_CHANGES = 16
FULL_REWRITE_THRESHOLD = 0.25

# Within a version, each folder suffix sorts after the suffixes it supersedes.
_CHANGES = "changes"
_DELETIONS = "deletions"
_FOLDED = "folded"
_FULL = "full"


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each write creates a versioned folder holding either a full snapshot or a delta, and is
    committed once Spark writes the ``_SUCCESS`` marker. Files are immutable, so an upsert's cost
    is proportional to its row count, and a DataFrame from ``read`` is unaffected by later writes.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.path = path
        self.keys = list(keys)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = None

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with its deltas."""
        live_folders = self._live_folders()
        if not live_folders:
            raise MissingDataError(f"no table has been written under {self.path}")
        snapshot = self._read_folder(live_folders[0])
        if len(live_folders) == 1:
            return snapshot
        deltas = union_batches(*(self._read_folder(name) for name in live_folders[1:]))
        changed_keys = deltas.select(F.struct(*self.keys).alias("_key"))
        unchanged = snapshot.join(
            changed_keys, F.struct(*self.keys) == F.col("_key"), "left_anti"
        )
        return unchanged.unionByName(self._latest(live_folders[1:]))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        live_folders = self._live_folders()
        return self._write(
            rows, _parse_version(live_folders[-1]) + 1 if live_folders else 0, _FULL
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return the written rows.

        Streaming jobs pass the batch id as ``version`` to make replays idempotent.
        """
        live_folders = self._live_folders()
        if not live_folders:
            return self._write(rows, version or 0, _FULL)
        latest_version = _parse_version(live_folders[-1])
        if version is not None and version <= latest_version:
            return rows.limit(0)
        if len(live_folders) > MAX_PENDING_CHANGES:
            self._fold(live_folders)
        return self._write(rows, version or latest_version + 1, _CHANGES)

    def delete(self, rows: DataFrame) -> None:
        """Delete ``rows``, which must have been read from this table."""
        if not rows.isEmpty():
            self._write(rows, _parse_version(self._live_folders()[-1]) + 1, _DELETIONS)

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention job to remove."""
        live_folders = self._live_folders()
        older_folders = (
            name
            for name in self._folder.names()
            if live_folders and name < live_folders[-1]
        )
        return [
            f"{self.path}/{name}" for name in older_folders if name not in live_folders
        ]

    def _live_folders(self) -> list[str]:
        """List the latest snapshot and later deltas not superseded by compaction, oldest first."""
        live_folders = []
        for name in reversed(self._folder.names()):
            is_compacted = (
                live_folders
                and live_folders[0].endswith(_FOLDED)
                and not name.endswith(_FULL)
            )
            if not is_compacted and self._folder.holds(f"{name}/_SUCCESS"):
                live_folders.insert(0, name)
                if name.endswith(_FULL):
                    break
        return live_folders

    def _fold(self, live_folders: list[str]) -> None:
        snapshot_size, *delta_sizes = (
            Folder(self._spark, f"{self.path}/{name}").size() for name in live_folders
        )
        if sum(delta_sizes) >= FULL_REWRITE_THRESHOLD * snapshot_size or any(
            n.endswith(_DELETIONS) for n in live_folders
        ):
            self._write(self.read(), _parse_version(live_folders[-1]), _FULL)
        else:
            self._write(
                self._latest(live_folders[1:]),
                _parse_version(live_folders[-1]),
                _FOLDED,
            )

    def _latest(self, delta_folders: Sequence[str]) -> DataFrame:
        """Return the latest row per key in ``delta_folders`` (oldest first), omitting deleted keys."""
        deltas = [
            self._read_folder(name).withColumns(
                {"_age": F.lit(age), "_deleted": F.lit(name.endswith(_DELETIONS))}
            )
            for age, name in enumerate(reversed(delta_folders))
        ]
        latest = union_batches(*deltas)
        if len(deltas) > 1:
            latest = get_first_row_per_key(latest, self.keys, ["_age"])
        return latest.filter("NOT _deleted").select(*self._schema.names)

    def _read_folder(self, name: str) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        rows = reader.parquet(f"{self.path}/{name}")
        self._schema = self._schema or rows.schema
        return rows

    def _write(self, rows: DataFrame, version: int, kind: str) -> DataFrame:
        name = f"{version:012d}-{kind}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.path}/{name}", mode="overwrite")
        self._schema = rows.schema
        return self._read_folder(name)


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
