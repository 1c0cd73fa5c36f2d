"""Validation queries: individual checks, flagged rows, scores and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc

from rowsieve.functions.parsing import parse_number
from rowsieve.functions.text import matches
from rowsieve.jobs.declared_rules import check_declared_rules
from rowsieve.operators import checks, reports
from rowsieve.operators.duplicates import number_occurrences
from rowsieve.operators.flagging import Rule, list_violations
from rowsieve.plans import sales, validation
from rowsieve.plans.comparison import compare_rule_sets
from rowsieve.plans.order_lines import validate_lines
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sampling import estimate_score
from rowsieve.sources.tables import read_table
from rowsieve.sources.workspace import generate_folder_path

SAMPLE_FRACTION, SAMPLE_SEED = 0.1, 42


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every null value in the six required columns."""
    rules = {
        column: checks.check_required(issue, column)
        for column, issue in validation.MISSING.items()
    }
    return list_violations(read_table(spark, data_dir, "sales_raw"), rules, "row_id")


def check_duplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate records, each with the row id of its first occurrence."""
    priced_df = validation.with_price(read_table(spark, data_dir, "sales_raw"))
    ranked_df = number_occurrences(priced_df, validation.RECORD_KEY, "row_id")
    duplicates_df = ranked_df.filter("occurrence > 1")
    return duplicates_df.select("row_id", "order_id", "first_row_id", "occurrence")


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emails and phone numbers that don't have the required format."""
    rules = {
        "email": checks.check_pattern(
            validation.INVALID_EMAIL, "email", sales.EMAIL_PATTERN
        ),
        "phone": checks.check_pattern(
            validation.INVALID_PHONE, "phone", sales.PHONE_PATTERN
        ),
    }
    return list_violations(read_table(spark, data_dir, "sales_raw"), rules, "row_id")


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices of zero or less."""
    rule = checks.check_positive(validation.INVALID_PRICE, "price_num")
    return _find_violations(spark, data_dir, unit_price=rule)


def check_quantile_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prices above three times the exact 99th percentile."""
    raw_df = read_table(spark, data_dir, "sales_raw")
    threshold = lit(validation.price_ceiling(raw_df)).cast("double").alias("threshold")
    priced_df = raw_df.select(
        "row_id", "order_id", parse_number("unit_price").alias("price"), threshold
    )
    return priced_df.filter("price > threshold")


def check_positive_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quantities that are missing, non-numeric or not positive."""
    rule = checks.check_positive_numeric(validation.INVALID_QTY, "quantity_num")
    return _find_violations(spark, data_dir, quantity=rule)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List provinces that are neither a canonical name nor a known alias."""
    raw_df = read_table(spark, data_dir, "sales_raw")
    resolved_df = validation.with_province(raw_df, Provinces.read(spark, data_dir))
    rule = checks.check_domain(validation.INVALID_PROVINCE, "province", "province_std")
    return list_violations(resolved_df, {"province": rule}, "row_id")


def check_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """List order dates after the cutoff date."""
    rule = checks.check_not_future(
        validation.FUTURE_DATE, "order_dt", sales.DEFAULT_CUTOFF
    )
    return _find_violations(spark, data_dir, order_date=rule)


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ship dates before their order date, where both are valid dates."""
    rule = checks.check_date_order(validation.SHIP_BEFORE_ORDER, "order_dt", "ship_dt")
    return _find_violations(spark, data_dir, ship_date=rule)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List numeric discounts below 0 or above 100."""
    rule = checks.check_range(
        validation.INVALID_DISCOUNT, "discount_num", *sales.DISCOUNT_RANGE
    )
    return _find_violations(spark, data_dir, discount_pct=rule)


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer names with leading or trailing whitespace."""
    rules = {
        "customer_name": checks.check_whitespace(validation.WHITESPACE, "customer_name")
    }
    return list_violations(read_table(spark, data_dir, "sales_raw"), rules, "row_id")


def check_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose customer id is a placeholder or is missing from the customer master."""
    orders = read_table(spark, data_dir, "sales_raw").filter("customer_id IS NOT NULL")
    customers = read_table(spark, data_dir, "crm_customers")
    checked_df = checks.with_orphan_flag(
        orders, "customer_id", customers, "customer_id", "is_orphan"
    )
    is_placeholder = matches("customer_id", sales.PLACEHOLDER_CUSTOMER).alias(
        "is_placeholder"
    )
    flagged_df = checked_df.select(
        "row_id", "order_id", "customer_id", is_placeholder, "is_orphan"
    )
    return flagged_df.filter("is_placeholder OR is_orphan")


def flag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve checks and tag every row with its issue codes and highest severity."""
    return _read_flagged_sales(spark, data_dir).select("row_id", "issues", "severity")


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the severity and violation count for each of the twelve checks."""
    return reports.check_summary(
        _read_flagged_sales(spark, data_dir), validation.ISSUES
    )


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by their highest severity."""
    return reports.severity_distribution(_read_flagged_sales(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the table from 0 to 100 as the percentage of rows with no issues."""
    return reports.quality_score(_read_flagged_sales(spark, data_dir))


def weighted_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the table, penalizing critical issues more than warning and info issues."""
    return reports.weighted_score(
        _read_flagged_sales(spark, data_dir), validation.ISSUES
    )


def sampled_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quality score from a reproducible 10% sample."""
    raw_df = read_table(spark, data_dir, "sales_raw")
    provinces = Provinces.read(spark, data_dir)
    return estimate_score(raw_df, provinces, SAMPLE_FRACTION, SAMPLE_SEED)


def issue_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rate of each issue by order month."""
    flagged_df = _read_flagged_sales(spark, data_dir).withColumn(
        "order_month", trunc("order_dt", "month")
    )
    return reports.issue_rates_by_group(flagged_df, "order_month")


def sales_rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales reps by data quality and report each rep's most frequent issue."""
    return reports.scorecard(
        _read_flagged_sales(spark, data_dir), validation.ISSUES, "sales_rep"
    )


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the validation rules and the audit rules on the same rows."""
    raw_df = read_table(spark, data_dir, "sales_raw")
    return compare_rule_sets(raw_df, Provinces.read(spark, data_dir))


def validate_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rules declared in a table, store each violation and report every rule's outcome."""
    raw_df, rules = (
        read_table(spark, data_dir, name) for name in ("sales_raw", "quality_rules")
    )
    output_path = generate_folder_path(spark, "declared-rules")
    return check_declared_rules(
        raw_df, rules, sales.SALES_COLUMNS, "row_id", output_path
    )


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on typed order lines, their orders and their customers."""
    tables = (
        read_table(spark, data_dir, name) for name in ("lineitem", "orders", "customer")
    )
    return validate_lines(*tables)


def _read_flagged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "sales_raw")
    return validation.flag_sales(raw_df, Provinces.read(spark, data_dir))


def _find_violations(spark: SparkSession, data_dir: str, **rules: Rule) -> DataFrame:
    parsed_df = validation.with_parsed_values(read_table(spark, data_dir, "sales_raw"))
    return list_violations(parsed_df, rules, "row_id")
