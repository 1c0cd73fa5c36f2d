"""Generate a reproducible dirty dataset from trusted orders and evaluate validation rules on it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode

from rowsieve.operators.faults import fault_names
from rowsieve.plans import sales_faults, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, SALES_COLUMNS
from rowsieve.session import run_concurrently
from rowsieve.sources.csv import write_csv
from rowsieve.sources.tables import store_table


def write_dirty_dataset(
    trusted_orders: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    seed: int = sales_faults.DEFAULT_SEED,
) -> DataFrame:
    """Write the dataset and return its ground truth: the dirty rows labeled with their ``faults``.

    Creates ``dirty`` (CSV, shuffled, with no fault metadata), ``clean`` (CSV), ``fault_counts``
    (CSV) and ``answer_key`` (Parquet) under ``output_dir``. These paths must not already exist.
    """
    dirty = store_table(
        sales_faults.build_dirty_dataset(trusted_orders, aliases, seed),
        f"{output_dir}/answer_key",
    )
    shuffled = dirty.orderBy("shuffle_key").select(*SALES_COLUMNS)
    clean = sales_faults.build_clean_dataset(trusted_orders).select(*SALES_COLUMNS)
    run_concurrently(
        trusted_orders.sparkSession,
        [
            lambda: write_csv(shuffled, f"{output_dir}/dirty"),
            lambda: write_csv(clean, f"{output_dir}/clean"),
            lambda: write_csv(fault_counts(dirty), f"{output_dir}/fault_counts"),
        ],
    )
    return dirty


def fault_counts(dirty: DataFrame) -> DataFrame:
    """Return the actual row count for each fault type."""
    injected_faults = dirty.select(explode(fault_names()).alias("fault"))
    return injected_faults.groupBy("fault").agg(count("*").alias("n_rows"))


def measure_recall(
    trusted_orders: DataFrame,
    provinces: Provinces,
    output_dir: str,
    seed: int = sales_faults.DEFAULT_SEED,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Validate a dirty copy of the orders in shuffled order and return recall per fault type.

    Rows are written to ``output_dir/checked`` with their injected faults and detected issues, so
    false negatives can be investigated.
    """
    dirty = sales_faults.build_dirty_dataset(trusted_orders, provinces.aliases, seed)
    sales = dirty.withColumn("row_id", col("shuffle_key"))
    flagged = validation.flag_for_storage(sales, provinces, cutoff)
    validated = store_table(
        flagged.select(*dirty.columns, "issues", "severity"), f"{output_dir}/checked"
    )
    return sales_faults.detection_recall(validated)
