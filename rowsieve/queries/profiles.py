"""Profiling queries for the raw table: missing values, frequent values, prices and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, to_date, trunc

from rowsieve.functions.parsing import parse_date
from rowsieve.operators import profile, sketches
from rowsieve.operators.drift import weekly_drift
from rowsieve.operators.type_inference import infer_types
from rowsieve.plans import profiles, validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import SALES_COLUMNS, deduplicate_messages
from rowsieve.sources.csv import NULL_TOKENS
from rowsieve.sources.tables import read_table

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
IDENTIFYING_COLUMNS = ("order_id", "customer_id", "customer_name", "email", "phone")
SUSPICIOUS_SHARE = 0.002
DRIFT_COLUMNS = ("province", "category", "status", "discount_pct", "sales_rep")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each sales column that contains nulls."""
    return profile.missing_profile(
        read_table(spark, data_dir, "sales_raw"), SALES_COLUMNS
    )


def completeness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness by column and order month, for use in a heat map."""
    sales = read_table(spark, data_dir, "sales_raw")
    sales_with_month = sales.withColumn(
        "order_month", trunc(parse_date("order_date"), "month")
    )
    metrics = profile.completeness(sales_with_month, SALES_COLUMNS, by=["order_month"])
    return metrics.select(
        "order_month", "column_name", "n_rows", "n_missing", "completeness_pct"
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent province spellings and whether each is canonical."""
    sales = read_table(spark, data_dir, "sales_raw")
    return profiles.top_provinces(sales, Provinces.read(spark, data_dir))


def suggest_province_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases by fuzzy matching unknown spellings to the nearest canonical name."""
    sales = read_table(spark, data_dir, "sales_raw")
    return profiles.alias_suggestions(sales, Provinces.read(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plausible unit prices in 50 equal-width bins."""
    return profiles.price_histogram(read_table(spark, data_dir, "sales_raw"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, box plot whiskers and the outlier count for positive unit prices."""
    return profiles.price_box(read_table(spark, data_dir, "sales_raw"))


def price_distribution_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unit price distributions before and after repair, using the same bins."""
    return profiles.prices_before_and_after(read_table(spark, data_dir, "sales_raw"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each string column's type from all of its values and count type mismatches."""
    return infer_types(
        read_table(spark, data_dir, "sales_raw"), SALES_COLUMNS, NULL_TOKENS
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles and the resulting outliers, overall and per category."""
    sales_with_price = validation.with_price(read_table(spark, data_dir, "sales_raw"))
    estimates = sketches.quantiles_by_group(
        sales_with_price,
        "price_num",
        "category",
        PRICE_QUANTILES,
        validation.OUTLIER_FACTOR,
    )
    return estimates.withColumnRenamed("n_values", "n_prices")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: populated value count, approximate distinct count and string lengths."""
    return sketches.column_profile(
        read_table(spark, data_dir, "sales_raw"), SALES_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent values in identifying columns, such as placeholders and hot keys."""
    sales = read_table(spark, data_dir, "sales_raw")
    return sketches.frequent_values(sales, IDENTIFYING_COLUMNS, SUSPICIOUS_SHARE)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly distribution drift between incoming orders and those already loaded."""
    messages = deduplicate_messages(read_table(spark, data_dir, "sales_feed"))
    baseline = read_table(spark, data_dir, "sales_raw")
    features = {
        **{column: col(column) for column in DRIFT_COLUMNS},
        "phone": isnull("phone"),
    }
    drift = weekly_drift(messages, baseline, features, to_date("received_at"))
    return drift.withColumnRenamed("n_rows", "n_messages")
