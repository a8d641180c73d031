"""Scratch space on shared cluster storage, so intermediate data survives executor loss."""

import tempfile
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from splitmart.errors import SettingsError

# Ensures that concurrent steps use the same checkpoint directory.
_SCRATCH_DIR_LOCK = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without it."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SCRATCH_DIR_LOCK:
        if not sc.getCheckpointDir():
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise SettingsError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="splitmart-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_scratch_dir(
    spark: SparkSession, purpose: str, run_id: str | None = None
) -> str:
    """Return the scratch path for ``run_id``, or a new unique path if it is omitted."""
    return f"{get_shared_dir(spark)}/splitmart/{purpose}-{run_id or uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint so that multiple consumers can reuse the result."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()
