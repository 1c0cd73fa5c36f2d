"""Read and write Parquet tables by path or by name."""

from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rowsieve.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str = ""
) -> DataFrame:
    """Read a table from ``data_dir``. Pass ``schema`` to skip the schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(data_dir, name))


def store_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. With ``replace``, write a new version."""
    folder = files.resolve_output_path(df.sparkSession, path, replace)
    df.write.parquet(folder, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete table that ``store_table`` wrote to a path."""
    return spark.read.parquet(files.get_current_version_path(spark, path))


def store_dataframes(dfs: Iterable[DataFrame], path: str) -> DataFrame:
    """Write one or more DataFrames sequentially to a new table and read it back."""
    dfs = iter(dfs)
    first_df = store_table(next(dfs), path)
    for df in dfs:
        df.write.parquet(path, mode="append")
    return first_df.sparkSession.read.schema(first_df.schema).parquet(path)


def ensure_table(
    spark: SparkSession, name: str, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the named table, building it and writing it to ``path`` only if it doesn't exist.

    The table is registered after the write completes, so an interruption never exposes partial
    data. Complete output missing from a new session's catalog is registered without rebuilding.
    Files from an interrupted write are left untouched; the next attempt uses a new subfolder.
    """
    if not spark.catalog.tableExists(name):
        schema = None
        for attempt in count(1):
            folder = path if attempt == 1 else f"{path}/attempt-{attempt}"
            names = files.list_names(spark, folder)
            if not names:
                schema = store_table(build(), folder).schema
            if not names or files.SUCCESS_MARKER in names:
                break
        spark.catalog.createTable(
            name, files.qualify_path(spark, folder), "parquet", schema
        )
    return spark.table(name)


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if the DataFrame is missing any of the columns."""
    if missing := [column for column in columns if column not in df.columns]:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a DDL schema."""
    target_schema = StructType.fromDDL(schema)
    return df.select(*target_schema.names).to(target_schema)


def cast_to_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns to strings: plain numbers, decimals at full scale and ISO dates."""
    columns_to_cast = [
        name for name, dtype in df.dtypes if name in columns and dtype != "string"
    ]
    return df.withColumns({name: col(name).cast("string") for name in columns_to_cast})
