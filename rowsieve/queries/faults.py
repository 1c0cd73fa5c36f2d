"""Test data queries: synthetic orders, fault injection, and detection and repair metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from rowsieve.jobs import dirty_set, repair_reports
from rowsieve.operators.faults import inject_faults, shuffle_key
from rowsieve.plans import synthetic
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import ORDER_KEY
from rowsieve.plans.sales_faults import DEFAULT_SEED, SalesFaults
from rowsieve.sources.tables import cast_to_strings, read_table
from rowsieve.sources.workspace import generate_folder_path

FAULTS = SalesFaults(DEFAULT_SEED)


def synthesize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a clean sales table with one order per key of the ``orders`` table."""
    keys = read_table(spark, data_dir, "orders")
    return synthetic.synthesize_sales(keys, "o_orderkey", DEFAULT_SEED)


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject nulls into four columns, on disjoint sets of rows."""
    dirty = inject_faults(_read_trusted_sales(spark, data_dir), FAULTS.nulls())
    return dirty.select(
        "sale_id", _single_fault_column(), "email", "phone", "province", "customer_id"
    )


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject duplicate records by appending two independent samples of the rows."""
    with_duplicates = FAULTS.with_copies(_read_trusted_sales(spark, data_dir))
    return with_duplicates.select(
        "sale_id", "copy_no", *ORDER_KEY, "unit_price", "quantity"
    )


def inject_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite emails, phones, quantities and discounts with known invalid values."""
    faults = [
        FAULTS.bad_email(),
        FAULTS.bad_phone(),
        FAULTS.zero_quantity(),
        FAULTS.bad_discount(),
    ]
    dirty = inject_faults(_read_trusted_sales(spark, data_dir), faults)
    return dirty.select(
        "sale_id", "faults", "email", "phone", "quantity", "discount_pct"
    )


def inject_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace canonical province names with variant spellings."""
    orders = _read_trusted_sales(spark, data_dir).withColumn(
        "original_province", col("province")
    )
    with_variants = FAULTS.with_variants(
        orders, Provinces.read(spark, data_dir).aliases
    )
    dirty = inject_faults(with_variants, [FAULTS.province_variant()])
    return dirty.select(
        "sale_id", "original_province", _single_fault_column(), "province"
    )


def inject_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject negative and extremely high prices."""
    orders = _read_trusted_sales(spark, data_dir).withColumn(
        "original_price", col("unit_price")
    )
    dirty = inject_faults(orders, [FAULTS.negative_price(), FAULTS.huge_price()])
    return dirty.select("sale_id", "original_price", "faults", "unit_price")


def inject_date_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject ship dates that precede the order date, and future order dates."""
    dirty = inject_faults(
        _read_trusted_sales(spark, data_dir),
        [FAULTS.early_ship(), FAULTS.future_order()],
    )
    return dirty.select("sale_id", "faults", "order_date", "ship_date")


def inject_affix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject type mismatches and whitespace padding by adding prefixes and suffixes to values."""
    orders = cast_to_strings(_read_trusted_sales(spark, data_dir), ["quantity"])
    dirty = inject_faults(orders, [FAULTS.unit_suffix(), FAULTS.padded_name()])
    return dirty.select("sale_id", "faults", "quantity", "customer_name")


def inject_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace customer ids with placeholder ids."""
    orders = _read_trusted_sales(spark, data_dir).withColumn(
        "original_customer_id", col("customer_id")
    )
    dirty = inject_faults(orders, [FAULTS.orphan_customer()])
    return dirty.select(
        "sale_id", "original_customer_id", _single_fault_column(), "customer_id"
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows a reproducible random load order."""
    sort_key = shuffle_key(FAULTS.dice).alias("shuffle_key")
    return _read_trusted_sales(spark, data_dir).select("sale_id", "order_id", sort_key)


def build_dirty_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible dirty dataset and its clean copy, and return the ground truth."""
    aliases = Provinces.read(spark, data_dir).aliases
    output_dir = generate_folder_path(spark, "dirty-set")
    return dirty_set.write_dirty_dataset(
        _read_trusted_sales(spark, data_dir), aliases, output_dir
    )


def fault_detection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject known faults, validate the result and measure detection recall per fault type."""
    provinces = Provinces.read(spark, data_dir)
    output_dir = generate_folder_path(spark, "recall")
    return dirty_set.measure_recall(
        _read_trusted_sales(spark, data_dir), provinces, output_dir
    )


def repair_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the dirty dataset and count restored, removed and incorrect values per column."""
    provinces = Provinces.read(spark, data_dir)
    output_dir = generate_folder_path(spark, "repair-accuracy")
    return repair_reports.measure_repair(
        _read_trusted_sales(spark, data_dir), provinces, output_dir
    )


def _read_trusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_trusted")


def _single_fault_column() -> Column:
    return nullif("faults", lit("")).alias("fault")
