"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowsieve.plans.sales import FEED_SCHEMA, sales_schema
from tests.datasets import NOON, TABLES, VALID_SALE


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in the DDL schema's column order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a small DataFrame via Arrow so that no Python worker is needed."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_sales_df(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build a DataFrame with one row per dict of overrides applied to a valid sale.

    By default, row IDs start at 1 and each row has a unique order ID.
    """
    rows = [
        {**VALID_SALE, "row_id": row_id, "order_id": f"ORD{row_id}", **row_overrides}
        for row_id, row_overrides in enumerate(overrides, start=1)
    ]
    return make_df(spark, f"row_id bigint, {sales_schema()}", rows)


def make_message(message_id: int, **overrides: object) -> dict:
    """Build a valid feed message. By default, the order ID is derived from the message ID."""
    metadata = {"message_id": message_id, "received_at": NOON, "sent_at": NOON}
    return {**VALID_SALE, **metadata, "order_id": f"NEW{message_id}", **overrides}


def make_feed_df(spark: SparkSession, *messages: dict) -> DataFrame:
    """Build a batch DataFrame of feed messages."""
    return make_df(spark, FEED_SCHEMA, messages)


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return _sort_rows(
        tuple(row.values()) for row in records(df.select(*columns or "*"))
    )


def collect_column(df: DataFrame, column: str, order_by: str = "row_id") -> list:
    """Collect the values of `column`, sorted by `order_by`."""
    return [
        value
        for _, value in collect_sorted_rows(
            df.selectExpr(order_by, f"{column} AS _value")
        )
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        expected = result.fetchall()
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        if not all(map(_is_close, actual_row, expected_row)):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
