"""Queries for ingestion, export, and parsing strings into numbers and dates."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions import parsing
from rowsieve.plans import repair, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import RAW_COLUMNS, SALES_COLUMNS, with_revenue
from rowsieve.sources import csv
from rowsieve.sources.tables import cast_to_strings, ensure_table, read_table
from rowsieve.sources.workspace import generate_folder_path, generate_table_name


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV exports into the 16 string columns, restoring nulls and flagging malformed lines.

    ``sources.csv.parse_files`` does the same for a directory of CSV files.
    """
    lines = read_table(spark, data_dir, "sales_export_lines")
    return csv.parse_lines(lines, SALES_COLUMNS).select(
        "line_id", "malformed", *SALES_COLUMNS
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table to CSV without cleaning it, then read the files back."""
    sales = read_table(spark, data_dir, "sales_raw").select(*RAW_COLUMNS)
    output_dir = generate_folder_path(spark, "export")
    csv.write_csv(sales, output_dir, replace=True)
    return csv.read_csv(spark, output_dir, sales.schema)


def stage_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed orders into an all-string staging table so string-based checks can run on them."""
    trusted = read_table(spark, data_dir, "sales_trusted").withColumnRenamed(
        "sale_id", "row_id"
    )
    columns = [column for column in RAW_COLUMNS if column != "revenue"]
    staged = cast_to_strings(trusted, SALES_COLUMNS).select(*columns)
    table_name = generate_table_name("sales_staged")
    return ensure_table(
        spark, table_name, generate_folder_path(spark, "staged"), lambda: staged
    )


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the repaired sales table if it does not exist, and return its rows."""
    sales = read_table(spark, data_dir, "sales_raw")
    provinces = Provinces.read(spark, data_dir)
    table_name = generate_table_name("sales_remediated")
    output_dir = generate_folder_path(spark, "remediated")
    return ensure_table(
        spark, table_name, output_dir, lambda: repair.remediate(sales, provinces)
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price, quantity and discount strictly: null unless the entire string is numeric."""
    parsed = validation.with_parsed_values(read_table(spark, data_dir, "sales_raw"))
    return parsed.select("row_id", "price_num", "quantity_num", "discount_num")


def parse_number_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric prefix of price, quantity and discount, using 0 if there is none."""
    return read_table(spark, data_dir, "sales_raw").select(
        "row_id",
        parsing.parse_number_prefix("unit_price").alias("price_num"),
        parsing.parse_number_prefix("quantity").alias("quantity_num"),
        parsing.parse_number_prefix("discount_pct").alias("discount_num"),
        parsing.parse_integer_prefix("quantity").alias("quantity_int"),
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order and ship dates, returning null for anything but a valid ``yyyy-MM-dd`` date."""
    parsed = validation.with_parsed_values(read_table(spark, data_dir, "sales_raw"))
    return parsed.select("row_id", "order_dt", "ship_dt")


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue after discount for each trusted order, rounded to the nearest cent."""
    return with_revenue(read_table(spark, data_dir, "sales_trusted")).select(
        "sale_id", "revenue"
    )
