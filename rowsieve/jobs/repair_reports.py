"""Repair reports: an audit trail for real data and accuracy metrics for injected faults."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    equal_null,
    explode,
    expr,
    inline,
    lit,
    try_divide,
    when,
)

from rowsieve.functions.columns import array_of
from rowsieve.plans import repair, sales_faults, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, SALES_COLUMNS
from rowsieve.sources.tables import store_table
from rowsieve.sources.workspace import Scratch


def write_repair_trail(
    sales: DataFrame,
    provinces: Provinces,
    output_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write every removed row and changed cell to ``output_dir/trail`` and return them."""
    return store_table(
        repair.repair_trail(sales, provinces, cutoff), f"{output_dir}/trail"
    )


def measure_repair(
    trusted_orders: DataFrame,
    provinces: Provinces,
    output_dir: str,
    seed: int = sales_faults.DEFAULT_SEED,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Build dirty and clean datasets from trusted orders and run ``compare_repair`` on them."""
    dirty = sales_faults.build_dirty_dataset(trusted_orders, provinces.aliases, seed)
    return compare_repair(
        dirty,
        sales_faults.build_clean_dataset(trusted_orders),
        provinces,
        output_dir,
        cutoff,
    )


def compare_repair(
    dirty: DataFrame,
    clean: DataFrame,
    provinces: Provinces,
    output_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Repair the dirty rows in shuffled order and count the repair outcomes per column.

    Each ``sale_id`` has one clean row and a few dirty ones. A corrupted cell is removed with its
    row, restored or left incorrect, and repair may also corrupt a correct cell. All such cells are
    written to ``output_dir/differences`` with their clean, dirty and repaired values.
    """
    sales = dirty.withColumn("row_id", col("shuffle_key"))
    routed = validation.with_province(repair.route_sales(sales, cutoff), provinces)
    repair_exprs = repair.repair_expressions()
    is_kept = col("disposition") == repair.KEPT
    repaired_values = array(
        *(repair_exprs.get(c, col(c)).cast("string") for c in SALES_COLUMNS)
    )
    actual = routed.select(
        "sale_id",
        "copy_no",
        is_kept.alias("kept"),
        array(*SALES_COLUMNS).alias("dirty_value"),
        when(is_kept, repaired_values).otherwise(array()).alias("repaired_value"),
    )
    expected = clean.select("sale_id", array(*SALES_COLUMNS).alias("clean_value"))
    column_names = array_of(SALES_COLUMNS).alias("column_name")
    cells = arrays_zip(column_names, "clean_value", "dirty_value", "repaired_value")
    mismatched_cells = F.filter(
        cells,
        lambda cell: ~equal_null(cell["clean_value"], cell["dirty_value"])
        | (col("kept") & ~equal_null(cell["clean_value"], cell["repaired_value"])),
    )
    with Scratch(dirty.sparkSession, "repair-accuracy") as scratch:
        joined = actual.join(expected, "sale_id")
        comparison = scratch.materialize(
            joined.select("sale_id", "copy_no", "kept", mismatched_cells.alias("cells"))
        )
        exploded = comparison.select("sale_id", "copy_no", "kept", inline("cells"))
        differences = store_table(exploded, f"{output_dir}/differences")
        kept_counts = comparison.groupBy("sale_id").agg(count_if("kept").alias("n"))
        totals = kept_counts.selectExpr(
            "count(*) AS n_sales",
            "count_if(n = 0) AS n_lost",
            "count_if(n > 1) AS n_doubled",
            "sum(n) AS n_kept",
        )
        return _summarize_by_column(differences, totals.first().asDict())


def _summarize_by_column(
    differences: DataFrame, totals: dict[str, int | None]
) -> DataFrame:
    is_corrupted = ~equal_null("clean_value", "dirty_value")
    is_kept = col("kept")
    is_correct = equal_null("clean_value", "repaired_value")
    outcome_conditions = {
        "n_damaged": is_corrupted,
        "n_removed": is_corrupted & ~is_kept,
        "n_restored": is_corrupted & is_kept & is_correct,
        "n_still_wrong": is_corrupted & is_kept & ~is_correct,
        "n_harmed": ~is_corrupted,
    }
    counts = differences.groupBy("column_name").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        )
    )
    single_row = differences.sparkSession.range(1, numPartitions=1)
    column_names = single_row.select(
        explode(array_of(SALES_COLUMNS)).alias("column_name")
    )
    total_columns = {name: lit(total).cast("bigint") for name, total in totals.items()}
    report = (
        column_names.join(counts, "column_name", "left")
        .fillna(0)
        .withColumns(total_columns)
    )
    accuracy = try_divide(expr("n_kept - n_still_wrong - n_harmed"), "n_kept")
    return report.withColumn("accuracy", accuracy).drop("n_kept")
