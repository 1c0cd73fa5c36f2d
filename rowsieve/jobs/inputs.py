"""Readers for the supported sales input formats. Paths ending in ``.parquet`` are read as tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from rowsieve.functions.parsing import ISO_DATE_FORMAT, parse_date
from rowsieve.plans.sales import DATE_COLUMNS, RAW_COLUMNS, SALES_COLUMNS
from rowsieve.plans.validation import REQUIRED_COLUMNS
from rowsieve.sources import csv
from rowsieve.sources.tables import require_columns
from rowsieve.sources.workspace import Materializer, materialize


@dataclass(frozen=True)
class ExportFormat:
    """A source system's Spark date pattern and whether its values can contain line breaks."""

    date_layout: str = ISO_DATE_FORMAT
    multiline: bool = False

    def with_iso_dates(self, sales: DataFrame) -> DataFrame:
        """Convert valid dates that exactly match the pattern to ISO; leave other values as is."""
        if self.date_layout == ISO_DATE_FORMAT:
            return sales
        parsed_dates = {
            column: parse_date(column, self.date_layout) for column in DATE_COLUMNS
        }
        return sales.withColumns(
            {
                c: coalesce(parsed.cast("string"), c)
                for c, parsed in parsed_dates.items()
            }
        )


def read_exports(
    spark: SparkSession,
    path: str,
    materializer: Materializer,
    export_format: ExportFormat = ExportFormat(),
) -> csv.ParsedFiles:
    """Parse a CSV file, directory or table of CSV lines once and materialize the records.

    Each record's ``row_id`` is its ``line_id``. Lines in a table must use the standard columns.
    """
    if _is_parquet_path(path):
        records = materializer(csv.parse_lines(spark.read.parquet(path), SALES_COLUMNS))
        unusable_files = records.select("file_name", lit("").alias("problem")).filter(
            lit(False)
        )
    else:
        parsed = csv.parse_files(
            spark,
            path,
            SALES_COLUMNS,
            materializer,
            REQUIRED_COLUMNS,
            export_format.multiline,
        )
        records, unusable_files = parsed
    normalized = export_format.with_iso_dates(records)
    return csv.ParsedFiles(
        normalized.withColumnRenamed("line_id", "row_id"), unusable_files
    )


def read_sales(
    spark: SparkSession, path: str, export_format: ExportFormat = ExportFormat()
) -> DataFrame:
    """Read raw sales from a Parquet table with ``row_id`` or from CSV files.

    Raises an error on a missing column, an unusable header or a malformed line. Only the
    ``validate`` and ``consolidate`` jobs have outputs for rejected files and lines.
    """
    if _is_parquet_path(path):
        sales = spark.read.parquet(path)
        require_columns(sales, RAW_COLUMNS)
        return export_format.with_iso_dates(sales)
    records, unusable_files = read_exports(spark, path, materialize, export_format)
    if unusable_file := unusable_files.first():
        raise ValueError(f"in {unusable_file.file_name}, {unusable_file.problem}")
    if (
        malformed_line := records.filter("malformed")
        .select("file_name", "line_no")
        .first()
    ):
        raise ValueError(
            f"line {malformed_line.line_no} of {malformed_line.file_name} is malformed"
        )
    return records.select(*RAW_COLUMNS)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
