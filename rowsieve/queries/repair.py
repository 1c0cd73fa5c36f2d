"""Queries for data repair, deduplication, quarantine and remediation reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, trim

from rowsieve.functions import parsing
from rowsieve.functions.columns import is_true
from rowsieve.functions.numeric import clamp, default_if_out_of_range
from rowsieve.functions.text import normalize_email, strip
from rowsieve.jobs import backfill, quarantine
from rowsieve.jobs.repair_reports import write_repair_trail
from rowsieve.operators.duplicates import keep_first
from rowsieve.plans import repair, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.reentries import find_changed_duplicates
from rowsieve.plans.sales import DISCOUNT_RANGE, ORDER_KEY, RAW_COLUMNS
from rowsieve.sources.batches import BatchStore
from rowsieve.sources.tables import conform_to_schema, read_table
from rowsieve.sources.workspace import generate_folder_path


def standardize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map province spellings to canonical names under both rule sets, and flag unknown values."""
    provinces = Provinces.read(spark, data_dir)
    resolved = validation.with_province(_read_raw_sales(spark, data_dir), provinces)
    return provinces.for_audit.resolve(resolved, "province", "audited").select(
        "row_id",
        coalesce("province_std", "province").alias("province_std"),
        (isnotnull("province") & isnull("province_std")).alias("is_unknown"),
        coalesce("audited", "province").alias("province_audit"),
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from names under both rule sets, and normalize emails."""
    stripped_name = strip("customer_name")
    return _read_raw_sales(spark, data_dir).select(
        "row_id",
        stripped_name.alias("name_stripped"),
        is_true(stripped_name != col("customer_name")).alias("had_whitespace"),
        trim("customer_name").alias("name_trimmed"),
        normalize_email("email").alias("email_normalized"),
    )


def extract_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw quantity string with the integer extracted from it during repair."""
    quantity_digits = parsing.extract_integer("quantity").alias("quantity_digits")
    return _read_raw_sales(spark, data_dir).select(
        "row_id", "quantity", quantity_digits
    )


def repair_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair numeric strings using digit extraction, absolute values, defaults or clamping."""
    discount = parsing.parse_number_prefix("discount_pct")
    return _read_raw_sales(spark, data_dir).select(
        "row_id",
        parsing.extract_integer("quantity").alias("quantity_digits"),
        F.abs(parsing.parse_number_prefix("quantity")).alias("quantity_abs"),
        F.abs(parsing.parse_number_prefix("unit_price")).alias("price_abs"),
        default_if_out_of_range(discount, *DISCOUNT_RANGE, default=0.0).alias(
            "discount_reset"
        ),
        clamp(discount, *DISCOUNT_RANGE).alias("discount_clamped"),
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on the composite order key, keeping the first row loaded."""
    return keep_first(_read_raw_sales(spark, data_dir), ORDER_KEY, ["row_id"]).select(
        *RAW_COLUMNS
    )


def near_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that differ from their order's first record and flag those deduplication misses."""
    return find_changed_duplicates(_read_raw_sales(spark, data_dir))


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write retained and quarantined rows separately, and return the latter with their issues."""
    store = BatchStore(spark, generate_folder_path(spark, "quarantine"))
    quarantine.route_sales(
        _read_raw_sales(spark, data_dir), Provinces.read(spark, data_dir), store
    )
    return conform_to_schema(
        store.read(quarantine.QUARANTINE), repair.QUARANTINED_SCHEMA
    )


def remediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and quarantined rows, and standardize provinces, names and quantities."""
    return repair.remediate(
        _read_raw_sales(spark, data_dir), Provinces.read(spark, data_dir)
    )


def remediation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after deduplication and quarantine, with the retention rate."""
    return repair.funnel(repair.route_sales(_read_raw_sales(spark, data_dir)))


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main defect counts before and after repair."""
    return repair.before_and_after(_read_raw_sales(spark, data_dir))


def revenue_by_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's billed revenue by disposition: kept, duplicate or quarantined."""
    return repair.summarize_revenue_by_disposition(
        repair.route_sales(_read_raw_sales(spark, data_dir))
    )


def repair_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit trail of every row removed and value changed during repair."""
    sales = _read_raw_sales(spark, data_dir)
    provinces = Provinces.read(spark, data_dir)
    return write_repair_trail(
        sales, provinces, generate_folder_path(spark, "repair-trail")
    )


def backfill_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing or invalid emails, phones and provinces from the customer master.

    Values are looked up as of the order date.
    """
    sales = _read_raw_sales(spark, data_dir)
    customers = read_table(spark, data_dir, "crm_customers")
    provinces = Provinces.read(spark, data_dir)
    output_dir = generate_folder_path(spark, "backfill")
    backfilled = backfill.backfill_contacts(
        sales, customers, provinces, output_dir
    ).completed
    source_id_columns = (f"{field}_record_id" for field in backfill.BACKFILL_FIELDS)
    return backfilled.select(
        "row_id",
        "customer_id",
        *backfill.BACKFILL_FIELDS,
        *source_id_columns,
        "n_unusable",
    )


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")
