"""Readers and writers for Parquet and CSV tables."""

from collections.abc import Iterable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from splitmart.errors import MissingDataError
from splitmart.scaling.days import rebalance_by_day
from splitmart.sources.folders import Folder
from splitmart.sources.journal import Journal

# RFC 4180, with whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each must fit in a single task.
CSV_ROWS_PER_FILE = 2_000_000


def read_parquet(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read all ``.parquet`` files at or under ``path``, raising ``MissingDataError`` if none."""
    try:
        return spark.read.options(**{"pathGlobFilter": "*.parquet", **options}).parquet(
            path
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingDataError(f"no Parquet files under {path}") from error
        raise


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read Parquet using the schema of ``rows``. The directory may contain no data files."""
    reader = rows.sparkSession.read.schema(rows.schema)
    return reader.parquet(path, pathGlobFilter="*.parquet")


def write_parquet(rows: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite", compression=compression)
    return read_with_schema_of(rows, path)


class DatePartitionedTable:
    """A Parquet table partitioned by ``dt``.

    Rows are shuffled by date before writing, unless ``gathered`` says they already have been.
    """

    def __init__(self, spark: SparkSession, path: str, compression: str | None = None):
        self.path = path
        self._spark = spark
        self._compression = compression
        self._written: DataFrame | None = None

    def exists(self) -> bool:
        return Folder(self._spark, self.path).exists()

    def has_days(self) -> bool:
        return any(
            name.startswith("dt=") for name in Folder(self._spark, self.path).names()
        )

    def read(self) -> DataFrame:
        """Read the table. Raises if it has no data files, unless this instance wrote it."""
        if self._written is None:
            return read_parquet(self._spark, self.path)
        return read_with_schema_of(self._written, self.path)

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the entire table with ``rows``."""
        self.finish_rewrite()
        self._writer(rows if gathered else rebalance_by_day(rows)).save(
            self.path, mode="overwrite"
        )
        self._written = rows

    def replace_days(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite only the partitions present in ``rows``."""
        self.finish_rewrite()
        self._write_days(rows if gathered else rebalance_by_day(rows))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to their partitions without modifying existing files."""
        self.finish_rewrite()
        self._writer(rebalance_by_day(rows)).save(self.path, mode="append")
        self._written = rows

    def rewrite_days(
        self,
        days: Iterable[date],
        rows: DataFrame,
        num_files: int = 0,
        sort_columns: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite ``days`` with ``rows``, which may read from this table or leave a day empty.

        Rows are staged next to the table first, so ``finish_rewrite`` can recover from a failure.
        With ``num_files``, ``file_no`` assigns rows to that many files, sorted by ``sort_columns``.
        ``gathered`` rows are instead staged as final data files and then moved into the table.
        """
        plan = {
            "days": list(map(str, days)),
            "n_files": num_files,
            "order": sort_columns,
        }
        if gathered:
            self._writer(rows).save(self._beside, mode="overwrite")
            plan["schema"] = rows.schema.jsonValue()
        else:
            rows.write.parquet(self._beside, mode="overwrite", compression="zstd")
        self.journal("rewrite").append(**plan)
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Complete any pending rewrite. Call this before reading the input for another rewrite."""
        journal = self.journal("rewrite")
        if not (plan := journal.last()):
            return
        if "schema" in plan:
            self._take_in_files(plan)
        else:
            self._take_in_rows(plan)
        journal.append()

    def journal(self, purpose: str) -> Journal:
        """Return the metadata journal for ``purpose``, stored next to the table."""
        return Journal(self._spark, f"{self.path}.{purpose}/journal")

    @property
    def _beside(self) -> str:
        return f"{self.path}.rewrite/rows"

    def _take_in_rows(self, plan: dict) -> None:
        staged_df = self._spark.read.parquet(self._beside)
        if plan["n_files"]:
            repartitioned_df = staged_df.repartitionById(
                plan["n_files"], "file_no"
            ).drop("file_no")
            self._write_days(
                repartitioned_df.sortWithinPartitions("dt", *plan["order"])
            )
        else:
            self._write_days(rebalance_by_day(staged_df))
        non_empty_days = {
            str(row.dt) for row in staged_df.select("dt").distinct().collect()
        }
        self._write_empty_days(set(plan["days"]) - non_empty_days, staged_df)

    def _take_in_files(self, plan: dict) -> None:
        """Overwrite each partition with a copy of its smallest staged file, then move in the rest."""
        spark, staging_path = self._spark, self._beside
        partitions = [
            name
            for name in Folder(spark, staging_path).names()
            if name.startswith("dt=")
        ]
        staged_folders = {
            partition: Folder(spark, f"{staging_path}/{partition}")
            for partition in partitions
        }
        staged_files = {
            partition: folder.file_sizes(".parquet")
            for partition, folder in staged_folders.items()
        }
        if (copied_files := plan.get("copied")) is None:
            copied_files = {
                partition: min(sizes, key=sizes.get)
                for partition, sizes in staged_files.items()
            }
            reader = spark.read.schema(StructType.fromJson(plan["schema"]))
            paths = [
                f"{staging_path}/{partition}/{file_name}"
                for partition, file_name in copied_files.items()
            ]
            staged_df = reader.option("basePath", staging_path).parquet(
                *paths or [staging_path]
            )
            self._write_days(staged_df)
            self._write_empty_days(
                {day for day in plan["days"] if f"dt={day}" not in staged_files},
                staged_df,
            )
            self.journal("rewrite").append(**plan, copied=copied_files)
        for partition, folder in staged_folders.items():
            for file_name in staged_files[partition].keys() - {copied_files[partition]}:
                folder.hand_over(file_name, Folder(spark, f"{self.path}/{partition}"))

    def _write_days(self, rows: DataFrame) -> None:
        self._writer(rows, "dynamic").save(self.path, mode="overwrite")
        self._written = rows

    def _write_empty_days(self, days: Iterable[str], template_df: DataFrame) -> None:
        for day in days:
            write_parquet(
                template_df.drop("dt", "file_no").limit(0), f"{self.path}/dt={day}"
            )

    def _writer(
        self, rows: DataFrame, overwrite_mode: str = "static"
    ) -> DataFrameWriter:
        writer = rows.write.format("parquet").partitionBy("dt")
        codec_options = {"compression": self._compression} if self._compression else {}
        return writer.options(partitionOverwriteMode=overwrite_mode, **codec_options)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a CSV export, writing nulls as empty fields and empty strings as ``""``."""
    writer = rows.write.options(
        **CSV_DIALECT,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    )
    writer.csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Read ``write_csv`` output losslessly. Pass ``options`` to read other dialects."""
    # Spark replaces unquoted empty fields with nullValue, then nulls every string equal to it.
    # A sentinel that never occurs in the data therefore keeps "" distinct from null.
    lossless_options = {
        "nullValue": uuid4().hex,
        "multiLine": True,
        "lineSep": "\n",
        "mode": "FAILFAST",
    }
    return spark.read.options(**{**CSV_DIALECT, **lossless_options, **options}).csv(
        path, schema=schema
    )
