"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor, and is read back with column pruning.
"""

import tempfile
import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rowsieve.sources.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]
"""``materialize`` or ``Scratch.materialize``, letting the caller control the table's lifetime."""


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rowsieve-"))
    return context.getCheckpointDir()


def generate_folder_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/rowsieve/{purpose}-{uuid.uuid4().hex}"


def generate_table_name(purpose: str) -> str:
    """Generate a unique table name."""
    return f"{purpose}_{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Evaluate a DataFrame once by writing it to the shared folder and reading it back."""
    return _materialize_parquet(
        df.sparkSession, df, generate_folder_path(df.sparkSession, purpose)
    )


class Scratch:
    """Context manager for a folder of temporary tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = generate_folder_path(spark, purpose)
        self._numbers = count()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a table that is readable until the ``with`` block exits."""
        return _materialize_parquet(
            self._spark, df, f"{self._folder}/{next(self._numbers)}"
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        file_system, path = hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)


def _materialize_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
