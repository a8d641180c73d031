"""Publish SQL tables for analysts and dashboards to the Spark catalog or a JDBC database."""

import logging
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from splitmart.settings import Publishing
from splitmart.sources.files import read_parquet

log = logging.getLogger(__name__)

# Constants for a multiplicative hash that needs only standard SQL arithmetic.
_PRIME, _MULTIPLIER = 10_007, 6_151


class Warehouse(Protocol):
    """Interface for publishing and reading named tables."""

    def replace(self, table: str, rows: DataFrame) -> None:
        """Create or replace the table with the schema and data of ``rows``."""

    def read(self, table: str, id_column: str = "user_id") -> DataFrame:
        """Read a table in parallel, using the integer ``id_column`` to partition the read."""

    def count(self, table: str) -> int:
        """Return the table's row count."""


class CatalogWarehouse:
    """Parquet tables under ``location``, registered in a database of the session's catalog."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location

    def name_of(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{table}`"

    def replace(self, table: str, rows: DataFrame) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :location",
            {"location": self.location},
        )
        qualified_name = self.name_of(table)
        path = f"{self.location}/{table}"
        rows.write.saveAsTable(
            qualified_name, format="parquet", mode="overwrite", path=path
        )
        log.info("SQL can query %s", qualified_name)

    def read(self, table: str, id_column: str = "user_id") -> DataFrame:
        if self.spark.catalog.tableExists(self.name_of(table)):
            return self.spark.table(self.name_of(table))
        # Without a metastore, catalog entries do not persist across sessions.
        return read_parquet(self.spark, f"{self.location}/{table}")

    def count(self, table: str) -> int:
        return self.read(table).count()


class JdbcWarehouse:
    """Tables in a database such as PostgreSQL. The JDBC driver must be on Spark's classpath."""

    def __init__(self, spark: SparkSession, publishing: Publishing):
        self.spark = spark
        self.publishing = publishing
        self._options = {
            "url": publishing.jdbc_url,
            "preferTimestampNTZ": True,
            "batchsize": publishing.batch_size,
            "fetchsize": publishing.batch_size,
            "numPartitions": publishing.connections,
            **publishing.jdbc_options,
        }

    def replace(self, table: str, rows: DataFrame) -> None:
        rows.write.format("jdbc").options(dbtable=table, **self._options).mode(
            "overwrite"
        ).save()

    def read(self, table: str, id_column: str = "user_id") -> DataFrame:
        predicates = build_partition_predicates(
            f'"{id_column}"', self.publishing.connections
        )
        options = {name: str(value) for name, value in self._options.items()}
        url = options.pop("url")
        return self.spark.read.jdbc(
            url, table, predicates=predicates, properties=options
        )

    def count(self, table: str) -> int:
        query = f"SELECT count(*) row_count FROM {table}"
        return self.spark.read.load(
            format="jdbc", query=query, **self._options
        ).collect()[0][0]


def build_partition_predicates(column: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that hash-partition rows evenly, even with clustered or strided ids."""
    hash_sql = f"MOD(ABS(MOD({column}, {_PRIME})) * {_MULTIPLIER}, {_PRIME})"
    return [
        f"COALESCE(MOD({hash_sql}, {num_partitions}), 0) = {i}"
        for i in range(num_partitions)
    ]
