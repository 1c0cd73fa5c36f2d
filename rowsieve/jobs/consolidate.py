"""Consolidate CSV exports from multiple systems into one validated table.

Source systems differ in column order, extra or missing columns, and date format. Each file is
parsed using its own header. Validation then runs on the union of all sources, so an order exported
by two systems is detected as a duplicate.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rowsieve.functions.parsing import ISO_DATE_FORMAT
from rowsieve.jobs.inputs import ExportFormat
from rowsieve.plans import validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, RAW_COLUMNS, SALES_COLUMNS
from rowsieve.session import run_concurrently
from rowsieve.sources import csv
from rowsieve.sources.tables import store_table
from rowsieve.sources.workspace import Scratch

# Size of the id range reserved per source for records that have no row_id.
IDS_PER_SOURCE = 2**48


class ExportSource(NamedTuple):
    """A directory of CSV files and the Spark date pattern they use."""

    folder: str
    date_layout: str = ISO_DATE_FORMAT


class ConsolidationOutputs(NamedTuple):
    """The output tables, each written to a subdirectory named after its field."""

    landed: DataFrame
    unusable_files: DataFrame
    set_aside: DataFrame


def consolidate_exports(
    spark: SparkSession,
    sources: Sequence[ExportSource],
    provinces: Provinces,
    output_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> ConsolidationOutputs:
    """Write every record with its ``source_no``, ISO dates, ``issues`` and ``severity``.

    If the files have a ``row_id`` column, it defines the load order and must be unique across
    sources. Other records follow, ordered by source, file name and position. Files missing a
    required column are reported, and their records are written to ``set_aside`` along with records
    that have too many fields.
    """
    if not sources:
        raise ValueError("there must be at least one source")
    with Scratch(spark, "intake") as scratch:
        read_tasks = [
            partial(_read_source, spark, *indexed_source, scratch)
            for indexed_source in enumerate(sources)
        ]
        parsed_sources = run_concurrently(spark, read_tasks)
        records, unusable_files = (
            reduce(DataFrame.union, dfs) for dfs in zip(*parsed_sources)
        )
        sales = records.filter("NOT malformed").select(
            "row_id", "source_no", *SALES_COLUMNS
        )
        flagged = validation.flag_for_storage(sales, provinces, cutoff)
        results = ConsolidationOutputs(
            flagged.select(*sales.columns, "issues", "severity"),
            unusable_files,
            records.filter("malformed").select(
                "source_no", "file_name", "line_no", "line_text"
            ),
        )
        write_tasks = (
            partial(store_table, df, f"{output_dir}/{name}")
            for name, df in results._asdict().items()
        )
        return ConsolidationOutputs(*run_concurrently(spark, write_tasks))


def _read_source(
    spark: SparkSession, number: int, source: ExportSource, scratch: Scratch
) -> csv.ParsedFiles:
    export_format = ExportFormat(source.date_layout, multiline=True)
    required_columns = validation.REQUIRED_COLUMNS
    records, unusable_files = csv.parse_files(
        spark,
        source.folder,
        RAW_COLUMNS,
        scratch.materialize,
        required_columns,
        export_format.multiline,
    )
    fallback_id = col("line_id") + (number + 1) * IDS_PER_SOURCE
    row_id = coalesce(col("row_id").try_cast("long"), fallback_id)
    dfs = (
        export_format.with_iso_dates(records.withColumn("row_id", row_id)),
        unusable_files,
    )
    return csv.ParsedFiles(*(df.withColumn("source_no", lit(number)) for df in dfs))
