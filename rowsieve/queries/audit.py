"""Audit queries: fourteen audits, the dashboard, the clean table and its verification."""

from pyspark.sql import DataFrame, SparkSession

from rowsieve.functions.parsing import parse_number_prefix
from rowsieve.operators.outliers import trim_by_mean
from rowsieve.plans import audit
from rowsieve.plans.provinces import Provinces
from rowsieve.sources.tables import ensure_table, read_table
from rowsieve.sources.workspace import generate_folder_path, generate_table_name


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, excluding blank strings, in the seven key columns."""
    return audit.null_counts(_read_raw_sales(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of email, phone and province, counting blanks as missing."""
    return audit.completeness(_read_raw_sales(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 order ids with the most duplicates."""
    return audit.repeated_order_ids(_read_raw_sales(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of duplicate rows that match on all five key columns."""
    return audit.repeated_records(_read_raw_sales(spark, data_dir))


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 emails shared by the most customer ids."""
    return audit.shared_emails(_read_raw_sales(spark, data_dir))


def audit_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emails that fail the lenient format check."""
    return audit.invalid_emails(_read_raw_sales(spark, data_dir))


def audit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices that are missing, zero, negative or don't start with a number."""
    return audit.invalid_prices(_read_raw_sales(spark, data_dir))


def audit_mean_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices above 50 times the mean positive price."""
    return audit.price_outliers(_read_raw_sales(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the mean-based price audit until no outliers remain, to detect masked outliers."""
    price = parse_number_prefix("unit_price").alias("price")
    prices = _read_raw_sales(spark, data_dir).select("row_id", price)
    return trim_by_mean(prices, "price", audit.MEAN_OUTLIER_FACTOR)


def audit_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quantities that are missing, zero, negative or don't start with a number."""
    return audit.invalid_quantities(_read_raw_sales(spark, data_dir))


def audit_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """List discounts below 0 or above 100 percent."""
    return audit.invalid_discounts(_read_raw_sales(spark, data_dir))


def audit_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose ship date sorts before their order date, with the difference in days."""
    return audit.early_shipments(_read_raw_sales(spark, data_dir))


def audit_future_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders dated after the cutoff date."""
    return audit.future_orders(_read_raw_sales(spark, data_dir))


def nonstandard_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each non-canonical province spelling."""
    return audit.nonstandard_provinces(
        _read_raw_sales(spark, data_dir), Provinces.read(spark, data_dir)
    )


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose stored revenue differs from the recomputed amount by more than a cent."""
    return audit.revenue_gaps(_read_raw_sales(spark, data_dir))


def audit_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six-row audit summary."""
    return audit.dashboard(_read_raw_sales(spark, data_dir))


def build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the typed clean table, excluding critical violations and duplicates."""
    sales = _read_raw_sales(spark, data_dir)
    provinces = Provinces.read(spark, data_dir)
    table_name = generate_table_name("sales_clean")
    path = generate_folder_path(spark, "clean")
    return ensure_table(
        spark, table_name, path, lambda: audit.clean_table(sales, provinces)
    )


def verify_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table's row count, retention percentage and recomputed revenue."""
    sales = _read_raw_sales(spark, data_dir)
    clean = audit.clean_numbers(audit.get_accepted_rows(sales))
    return audit.verify_clean(clean, sales.groupBy().count().scalar())


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")
