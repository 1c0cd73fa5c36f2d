"""Backfill contact fields that are still missing or invalid after repair from the customer master.

Values are looked up as of the order date, so later changes to a customer's contact details never
affect historical orders.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    stack,
    struct,
    to_date,
    when,
)

from rowsieve.functions.parsing import parse_date
from rowsieve.functions.text import matches, strip
from rowsieve.operators.as_of import get_max_as_of
from rowsieve.operators.skew import lookup_join
from rowsieve.plans import repair
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import (
    DEFAULT_CUTOFF,
    EMAIL_PATTERN,
    PHONE_PATTERN,
    RAW_COLUMNS,
)
from rowsieve.plans.validation import with_province
from rowsieve.session import run_concurrently
from rowsieve.sources.tables import store_table
from rowsieve.sources.workspace import Scratch

BACKFILL_FIELDS = ("email", "phone", "province")


class BackfillOutputs(NamedTuple):
    """Backfill output tables, each stored in a subfolder named after its field."""

    completed: DataFrame
    fills: DataFrame


def backfill_contacts(
    sales_df: DataFrame,
    customers_df: DataFrame,
    provinces: Provinces,
    output_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> BackfillOutputs:
    """Write the repaired table with contact fields backfilled, plus a log of every filled value.

    Each missing or invalid field gets the customer's latest valid value as of the order date, with
    ties broken by highest ``record_id``. ``<field>_record_id`` identifies the source record, and
    ``n_unusable`` counts fields still missing or invalid. Only rows needing a backfill are joined.
    """
    repaired_df = with_province(
        repair.remediate(sales_df, provinces, cutoff), provinces
    )
    missing_flags = struct(
        *(value.isNull().alias(field) for field, value in _standardize_fields().items())
    )
    with Scratch(sales_df.sparkSession, "backfill") as scratch:
        flagged_df = scratch.materialize(
            repaired_df.select(*RAW_COLUMNS, missing_flags.alias("gaps"))
        )
        needs_backfill = greatest(*(f"gaps.{field}" for field in BACKFILL_FIELDS))
        incomplete_df = flagged_df.filter(needs_backfill).withColumn(
            "day", parse_date("order_date")
        )
        lookup_df = scratch.materialize(
            _lookup_master_as_of(incomplete_df, customers_df, provinces)
        )
        joined_df = lookup_join(incomplete_df, lookup_df, ["customer_id", "day"])
        fill_cols = {
            f"{f}_fill": when(col("gaps")[f], col(f"{f}_fill")) for f in BACKFILL_FIELDS
        }
        filled_df = scratch.materialize(joined_df.withColumns(fill_cols))

        combined_df = filled_df.unionByName(
            flagged_df.filter(~needs_backfill), allowMissingColumns=True
        )
        writes = [
            lambda: store_table(_apply_fills(combined_df), f"{output_dir}/completed"),
            lambda: store_table(_build_fill_log(filled_df), f"{output_dir}/fills"),
        ]
        return BackfillOutputs(*run_concurrently(sales_df.sparkSession, writes))


def _standardize_fields() -> dict[str, Column]:
    """Map each field to its standardized value, or null if invalid. Requires ``province_std``."""
    patterns = {"email": EMAIL_PATTERN, "phone": PHONE_PATTERN}
    contact_cols = {
        f: when(matches(strip(f), pattern), strip(f)) for f, pattern in patterns.items()
    }
    return {**contact_cols, "province": col("province_std")}


def _lookup_master_as_of(
    incomplete_df: DataFrame, customers_df: DataFrame, provinces: Provinces
) -> DataFrame:
    versions_df = with_province(customers_df, provinces).withColumn(
        "day", to_date("updated_at")
    )
    sort_cols = ("updated_at", "record_id")
    fill_candidates = {
        f"{field}_fill": when(
            value.isNotNull(), struct(*sort_cols, value.alias("value"))
        )
        for field, value in _standardize_fields().items()
    }
    return get_max_as_of(
        incomplete_df, versions_df, "customer_id", "day", fill_candidates
    )


def _apply_fills(df: DataFrame) -> DataFrame:
    filled_cols = {
        field: coalesce(f"{field}_fill.value", field) for field in BACKFILL_FIELDS
    }
    source_ids = (
        col(f"{field}_fill.record_id").alias(f"{field}_record_id")
        for field in BACKFILL_FIELDS
    )
    n_unusable = sum(
        (col("gaps")[field] & isnull(f"{field}_fill")).cast("int")
        for field in BACKFILL_FIELDS
    )
    return df.withColumns(filled_cols).select(
        *RAW_COLUMNS, *source_ids, n_unusable.alias("n_unusable")
    )


def _build_fill_log(filled_df: DataFrame) -> DataFrame:
    stack_args = (
        arg for field in BACKFILL_FIELDS for arg in (lit(field), field, f"{field}_fill")
    )
    unpivoted_df = filled_df.select(
        "row_id", stack(lit(len(BACKFILL_FIELDS)), *stack_args)
    )
    return (
        unpivoted_df.toDF("row_id", "column_name", "old_value", "fill")
        .filter("fill IS NOT NULL")
        .selectExpr(
            "row_id",
            "column_name",
            "old_value",
            "fill.value AS new_value",
            "fill.record_id",
        )
    )
