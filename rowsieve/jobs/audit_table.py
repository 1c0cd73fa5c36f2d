"""Ingest a sales table, write the audit results, then build and verify the clean table.

Spark doesn't reuse scans across jobs, so the audits explicitly share two: an aggregation computes
all counts and the mean price, and a filter materializes the few rows that feed seven row-level
audits. Reconciliation doesn't depend on the mean, so it runs its own scan concurrently.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, lit

from rowsieve.plans import audit
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, RAW_COLUMNS, SALES_COLUMNS
from rowsieve.session import run_concurrently
from rowsieve.sources.tables import (
    cast_to_strings,
    ensure_table,
    require_columns,
    store_table,
)
from rowsieve.sources.workspace import Scratch

SECTIONS = (
    "completeness",
    "uniqueness",
    "validity",
    "consistency",
    "summary",
    "remediation",
)

# (section, result name, function that builds the result)
_Audit = tuple[str, str, Callable[[DataFrame], DataFrame]]

_REPORTS = (
    ("completeness", "null_counts", audit.null_count_report),
    ("completeness", "completeness", audit.completeness_report),
    ("summary", "audit_dashboard", audit.dashboard_report),
)


def run_audit(
    sales_df: DataFrame,
    provinces: Provinces,
    output_dir: str,
    table_prefix: str = "sales",
    sections: Sequence[str] = SECTIONS,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Run the selected sections and return ``result_name``, ``section`` and ``n_rows`` per output.

    The tables ``<table_prefix>_raw`` and ``<table_prefix>_clean`` are created if they don't exist.
    Every other result, even if empty, is written to its subfolder of ``output_dir`` as a new version
    that replaces the previous one. Use ``read_stored_table`` to read the current version.
    """
    if not sections or not set(sections) <= set(SECTIONS):
        raise ValueError(f"choose sections among: {', '.join(SECTIONS)}")
    require_columns(sales_df, RAW_COLUMNS)
    spark = sales_df.sparkSession
    staged_df = cast_to_strings(sales_df, SALES_COLUMNS).select(*RAW_COLUMNS)
    raw_df = ensure_table(
        spark, f"{table_prefix}_raw", f"{output_dir}/raw", lambda: staged_df
    )

    def write_audits(audits: Sequence[_Audit], source_df: DataFrame) -> list[DataFrame]:
        def write_audit(
            section: str, name: str, build: Callable[[DataFrame], DataFrame]
        ) -> DataFrame:
            stored_df = store_table(
                build(source_df), f"{output_dir}/{name}", replace=True
            )
            return _size(name, section, stored_df)

        return run_concurrently(
            spark,
            [partial(write_audit, *spec) for spec in audits if spec[0] in sections],
        )

    def build_clean_table() -> DataFrame | None:
        if "remediation" not in sections:
            return None
        build = partial(audit.clean_table, raw_df, provinces, cutoff)
        return ensure_table(
            spark, f"{table_prefix}_clean", f"{output_dir}/build_clean_table", build
        )

    def verify(clean_df: DataFrame | None, n_raw: int) -> list[DataFrame]:
        if clean_df is None:
            return []
        report_df = audit.verify_clean(clean_df, lit(n_raw).cast("bigint"))
        stored_df = store_table(report_df, f"{output_dir}/verify_clean", replace=True)
        clean_count_df = stored_df.select(
            *_label_columns("build_clean_table", "remediation"), "clean_records"
        )
        return [_size("verify_clean", "remediation", stored_df).union(clean_count_df)]

    def run_shared_scans(
        scratch: Scratch,
    ) -> tuple[Row, DataFrame | None, list[DataFrame]]:
        metrics_df = scratch.materialize(audit.compute_table_metrics(raw_df, cutoff))
        stats = metrics_df.select("n_rows", "mean_price").first()

        def materialize_invalid_rows() -> DataFrame | None:
            if not {"validity", "consistency"} & set(sections):
                return None
            return scratch.materialize(
                audit.find_invalid_rows(raw_df, stats.mean_price, cutoff)
            )

        return stats, *run_concurrently(
            spark,
            [materialize_invalid_rows, partial(write_audits, _REPORTS, metrics_df)],
        )

    with Scratch(spark, "audit") as scratch:
        steps = [partial(run_shared_scans, scratch), build_clean_table]
        ((n_rows, mean), invalid_df, report_counts), clean_df, standalone_counts = (
            run_concurrently(
                spark,
                [*steps, partial(write_audits, _standalone_audits(provinces), raw_df)],
            )
        )
        write_row_audits = partial(
            write_audits, _row_level_audits(mean, cutoff), invalid_df
        )
        row_audit_counts, verify_counts = run_concurrently(
            spark, [write_row_audits, partial(verify, clean_df, n_rows)]
        )
    return reduce(
        DataFrame.union,
        [*row_audit_counts, *report_counts, *verify_counts, *standalone_counts],
    )


def _standalone_audits(provinces: Provinces) -> list[_Audit]:
    audit_provinces = partial(audit.nonstandard_provinces, provinces=provinces)
    return [
        ("uniqueness", "duplicate_keys", audit.repeated_order_ids),
        ("uniqueness", "duplicate_groups", audit.repeated_records),
        ("uniqueness", "identity_conflicts", audit.shared_emails),
        ("consistency", "nonstandard_values", audit_provinces),
        ("consistency", "reconcile_revenue", audit.revenue_gaps),
    ]


def _row_level_audits(mean: float | None, cutoff: date) -> list[_Audit]:
    return [
        ("consistency", "audit_date_order", audit.early_shipments),
        (
            "consistency",
            "audit_future_date",
            partial(audit.future_orders, cutoff=cutoff),
        ),
        ("validity", "audit_email", audit.invalid_emails),
        ("validity", "audit_price", audit.invalid_prices),
        ("validity", "audit_mean_outlier", partial(audit.prices_far_above, mean=mean)),
        ("validity", "audit_quantity", audit.invalid_quantities),
        ("validity", "audit_discount", audit.invalid_discounts),
    ]


def _size(name: str, section: str, df: DataFrame) -> DataFrame:
    return df.agg(*_label_columns(name, section), count("*").alias("n_rows"))


def _label_columns(name: str, section: str) -> list[Column]:
    return [lit(name).alias("result_name"), lit(section).alias("section")]
