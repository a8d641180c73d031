"""Directory operations on any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or object storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location for every reader."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the direct children."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def file_sizes(self, suffix: str) -> dict[str, int]:
        """Return the size in bytes of each direct child whose name ends in ``suffix``."""
        statuses = self._files.listStatus(self._path)
        sizes = {status.getPath().getName(): status.getLen() for status in statuses}
        return {name: size for name, size in sizes.items() if name.endswith(suffix)}

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._to_path(self._path, name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._to_path(self._path, name))) as stream:
            stream.write(text.encode())

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Only use for directories this run created."""
        self._files.deleteOnExit(self._path)

    def hand_over(self, name: str, target: "Folder") -> None:
        """Move the child ``name`` into another directory on the same file system."""
        source = self._to_path(self._path, name)
        if not self._files.rename(source, self._to_path(target._path, name)):
            raise OSError(f"could not move {source} to {target._path}")


def resolve_path(root: str, path: str) -> str:
    """Resolve ``path`` against ``root``, unless it is absolute or has a URI scheme."""
    return path if re.match(r"/|[\w+.-]+:/", path) else f"{root}/{path}"
