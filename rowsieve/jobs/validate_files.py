"""Validate CSV exports: check, score, repair and quarantine, with every result written as CSV."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rowsieve.jobs.inputs import ExportFormat, read_exports
from rowsieve.operators import reports
from rowsieve.plans import repair, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, RAW_COLUMNS
from rowsieve.session import run_concurrently
from rowsieve.sources import csv, files
from rowsieve.sources.tables import conform_to_schema
from rowsieve.sources.workspace import Scratch

OUTPUT_SCHEMAS = {
    "malformed": "row_id bigint, file_name string, line_no bigint, line_text string",
    "unusable_files": "file_name string, problem string",
    "flagged": (
        f"{validation.FLAGGED_SCHEMA}, disposition string, "
        "new_customer_name string, new_province string, new_quantity bigint"
    ),
    "remediated": repair.REMEDIATED_SCHEMA,
    "quarantined": repair.QUARANTINED_SCHEMA,
    "check_results": "check_name string, severity string, affected bigint",
    "score": "n_total bigint, n_flagged bigint, n_clean bigint, score double",
    "severities": "severity string, n_rows bigint, pct double",
    "funnel": (
        "n_original bigint, n_after_dedup bigint, n_quarantined bigint, n_final bigint, "
        "retention_pct double"
    ),
}
REPORTS = ("check_results", "score", "severities", "funnel", "unusable_files")


@dataclass(frozen=True)
class ValidationOutputs:
    """A run's output directory, with one CSV subdirectory per entry in ``OUTPUT_SCHEMAS``."""

    spark: SparkSession
    folder: str

    @classmethod
    def current(cls, spark: SparkSession, output_dir: str) -> "ValidationOutputs":
        """Return the outputs of the latest completed run in ``output_dir``."""
        return cls(spark, files.get_current_version_path(spark, output_dir))

    def write(self, name: str, df: DataFrame) -> None:
        """Write the named output as CSV."""
        csv.write_csv(
            conform_to_schema(df, OUTPUT_SCHEMAS[name]), f"{self.folder}/{name}"
        )

    def read(self, name: str) -> DataFrame:
        """Read the named output using its schema."""
        return csv.read_csv(self.spark, f"{self.folder}/{name}", OUTPUT_SCHEMAS[name])

    def outcomes(self) -> DataFrame:
        """Read each input line's disposition from the outputs, with repaired values for kept rows."""
        repaired_columns = (
            f"new_{c} AS {c}" for c in ("customer_name", "province", "quantity")
        )
        dispositions = self.read("flagged").selectExpr(
            "row_id", "disposition", "order_id", "issues", "severity", *repaired_columns
        )
        malformed = self.read("malformed").select(
            "row_id", lit("malformed").alias("disposition")
        )
        return (
            dispositions.fillna("", ["issues", "severity"])
            .unionByName(malformed, allowMissingColumns=True)
            .withColumnRenamed("row_id", "line_id")
        )


def validate_exports(
    spark: SparkSession,
    path: str,
    provinces: Provinces,
    output_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    export_format: ExportFormat = ExportFormat(),
) -> ValidationOutputs:
    """Validate all exports at ``path`` as one table. A rerun replaces the outputs.

    The input is parsed and validated once, and all outputs are derived from the materialized
    result. They form a new version in ``output_dir``, which becomes current once all are written.
    """
    outputs = ValidationOutputs(
        spark, files.resolve_output_path(spark, output_dir, replace=True)
    )
    with Scratch(spark, "validation") as scratch:
        records, unusable_files = read_exports(
            spark, path, scratch.materialize, export_format
        )
        sales = records.filter("NOT malformed").select(*RAW_COLUMNS)
        flagged = validation.flag_for_storage(sales, provinces, cutoff)
        routed = scratch.materialize(repair.with_disposition(flagged))
        is_kept = col("disposition") == repair.KEPT
        repaired_columns = {
            f"new_{column}": when(is_kept, expr)
            for column, expr in repair.repair_expressions().items()
        }
        results = {
            "flagged": routed.withColumns(repaired_columns),
            "remediated": repair.get_repaired_rows(routed),
            "quarantined": repair.get_quarantined_rows(routed),
            "malformed": records.filter("malformed"),
            "unusable_files": unusable_files,
        }
        write_tasks = [partial(outputs.write, *result) for result in results.items()]
        run_concurrently(
            spark, [partial(_write_reports, routed, outputs, scratch), *write_tasks]
        )
    files.create_marker(spark, f"{outputs.folder}/{files.SUCCESS_MARKER}", "")
    return outputs


def _write_reports(
    routed: DataFrame, outputs: ValidationOutputs, scratch: Scratch
) -> None:
    """Count rows per issue combination in a single pass and write all reports from those counts."""
    issue_counts = scratch.materialize(
        routed.groupBy("issues", "severity", "disposition").count()
    )
    row_count = col("count")
    results = {
        "check_results": reports.check_summary(
            issue_counts, validation.ISSUES, row_count
        ),
        "score": reports.quality_score(issue_counts, weight=row_count),
        "severities": reports.severity_distribution(issue_counts, row_count),
        "funnel": repair.funnel(issue_counts, row_count),
    }
    run_concurrently(
        outputs.spark, [partial(outputs.write, *result) for result in results.items()]
    )
