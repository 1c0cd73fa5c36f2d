"""Audit rules that produce violation reports, a dashboard and a typed clean table.

Numbers are parsed from their numeric prefix, so ``5 units`` is 5 and ``TBD`` is 0. Ship and order
dates are compared as strings. Every violation report covers all raw rows, including duplicates,
and breaks ties by ``row_id``, which also spreads skewed values across sort partitions.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    try_divide,
    when,
)

from rowsieve.functions.columns import ColumnLike, map_of
from rowsieve.functions.numeric import percent, default_if_out_of_range
from rowsieve.functions.parsing import (
    parse_date,
    parse_integer_prefix,
    parse_number_prefix,
)
from rowsieve.functions.text import is_blank, normalize_email
from rowsieve.operators import checks, duplicates, profile
from rowsieve.operators.flagging import Issue, Rule, Severity, passes
from rowsieve.operators.outliers import positive_mean
from rowsieve.operators.reconcile import (
    AMOUNTS,
    RevenueColumns,
    find_revenue_mismatches,
)
from rowsieve.plans import validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import (
    DEFAULT_CUTOFF,
    DISCOUNT_RANGE,
    ORDER_KEY,
    SALES_COLUMNS,
    sales_schema,
)

KEY_COLUMNS = (
    "order_id",
    "customer_id",
    "email",
    "province",
    "unit_price",
    "quantity",
    "order_date",
)
CONTACT_COLUMNS = ("email", "phone", "province")
REVENUE_COLUMNS = RevenueColumns("quantity", "unit_price", "discount_pct", "revenue")
TOP_N = 20
MEAN_OUTLIER_FACTOR = 50

CLEAN_COLUMNS = tuple(column for column in SALES_COLUMNS if column != "revenue")
CLEAN_SCHEMA = sales_schema(
    CLEAN_COLUMNS, quantity="bigint", unit_price="double", discount_pct="double"
)

INVALID_QUANTITY = Issue("INVALID_QUANTITY", Severity.CRITICAL, "Invalid Quantity")
INVALID_ORDER_DATE = Issue(
    "INVALID_ORDER_DATE", Severity.CRITICAL, "Invalid Order Date"
)
NON_STANDARD_PROVINCE = Issue(
    "NON_STANDARD_PROVINCE", Severity.WARNING, "Province Spelling"
)
REVENUE_MISMATCH = Issue("REVENUE_MISMATCH", Severity.WARNING, "Revenue Mismatch")

# Matches 1+ characters, '@', 2+ characters, '.', 2+ characters. Possessive quantifiers commit to
# the first usable '@', which keeps matching time linear in the string length.
_LOOSE_EMAIL = r"(?s)\A.[^@]*+@..[^.]*+[.].."


class DashboardMetric(NamedTuple):
    """A condition to count, with its dashboard label, count column name and severity."""

    check_name: str
    count_column: str
    severity: Severity
    test: Column


def email_rule() -> Rule:
    """Require non-blank emails to match the loose email pattern."""
    return Rule(
        validation.INVALID_EMAIL, ~col("email").rlike(_LOOSE_EMAIL) & ~is_blank("email")
    )


def price_rule() -> Rule:
    """Require the price to be present and start with a positive number."""
    price = parse_number_prefix("unit_price")
    return checks.check_positive_numeric(validation.INVALID_PRICE, price)


def outlier_rule(mean: float | None) -> Rule:
    """Require the price to be at most 50 times the mean price."""
    upper_bound = None if mean is None else MEAN_OUTLIER_FACTOR * mean
    price = parse_number_prefix("unit_price")
    return checks.check_ceiling(validation.PRICE_OUTLIER, price, upper_bound)


def quantity_rule() -> Rule:
    """Require the quantity to be present and start with a positive number."""
    return checks.check_positive_numeric(
        INVALID_QUANTITY, parse_number_prefix("quantity")
    )


def discount_rule() -> Rule:
    """Require the discount to be between 0 and 100."""
    discount = parse_number_prefix("discount_pct")
    return checks.check_range(validation.INVALID_DISCOUNT, discount, *DISCOUNT_RANGE)


def date_order_rule() -> Rule:
    """Require the ship date to be on or after the order date, compared as strings."""
    return checks.check_date_order(
        validation.SHIP_BEFORE_ORDER, "order_date", "ship_date"
    )


def future_date_rule(cutoff: date) -> Rule:
    """Require the order date to be on or before the cutoff."""
    return checks.check_not_future(
        validation.FUTURE_DATE, parse_date("order_date"), cutoff
    )


def acceptance_rules(cutoff: date) -> list[Rule]:
    """Return the rules a row must pass to be included in the clean table."""
    return [
        checks.check_required(validation.MISSING["order_id"], "order_id"),
        checks.check_required(validation.MISSING["customer_id"], "customer_id"),
        price_rule(),
        quantity_rule(),
        checks.check_required(INVALID_ORDER_DATE, parse_date("order_date")),
        future_date_rule(cutoff),
        date_order_rule(),
    ]


def mean_price(sales: DataFrame) -> float | None:
    """Compute the mean of the positive prices, including outliers."""
    return positive_mean(sales, parse_number_prefix("unit_price"))


def null_counts(sales: DataFrame) -> DataFrame:
    """Count the nulls in each of ``KEY_COLUMNS``; blank strings are not counted."""
    return null_count_report(_aggregate_metrics(sales, _null_metrics()))


def completeness(sales: DataFrame) -> DataFrame:
    """Return the percentage of non-blank emails, phones and provinces, least complete first."""
    return completeness_report(_aggregate_metrics(sales, _blank_metrics()))


def compute_table_metrics(sales: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Compute one row of table-level metrics in a single scan.

    Includes ``n_rows``, ``mean_price`` and the inputs to the null count, completeness and
    dashboard reports.
    """
    price = parse_number_prefix("unit_price")
    mean = avg(when(price > 0, price)).alias("mean_price")
    return _aggregate_metrics(
        sales, _null_metrics(), _blank_metrics(), _dashboard_metrics_array(cutoff), mean
    )


def null_count_report(figures: DataFrame) -> DataFrame:
    """Build the ``null_counts`` report from the output of ``compute_table_metrics``."""
    counts = figures.select(explode("nulls").alias("column_name", "null_count"))
    return counts.orderBy(desc("null_count"), "column_name")


def completeness_report(figures: DataFrame) -> DataFrame:
    """Build the ``completeness`` report from the output of ``compute_table_metrics``."""
    blank_counts = explode("blanks").alias("column_name", "null_count")
    counts = figures.select(blank_counts, col("n_rows").alias("total_rows"))
    pct = percent(col("total_rows") - col("null_count"), "total_rows", 2)
    return counts.withColumn("completeness_pct", pct).orderBy(
        desc("null_count"), "column_name"
    )


def dashboard_report(figures: DataFrame) -> DataFrame:
    """Build the ``dashboard`` report from the output of ``compute_table_metrics``."""
    metrics_df = figures.select(inline("dashboard"), "n_rows")
    sorted_df = metrics_df.orderBy(desc("rank"), desc("affected"), "check_name")
    pct_of_total = percent("affected", "n_rows", 2).alias("pct_of_total")
    return sorted_df.select("check_name", "severity", "affected", pct_of_total)


def find_invalid_rows(
    sales: DataFrame, mean: float | None, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the rows that violate any rule, with the columns the violation reports need."""
    rules = [
        email_rule(),
        price_rule(),
        outlier_rule(mean),
        quantity_rule(),
        discount_rule(),
        date_order_rule(),
        future_date_rule(cutoff),
    ]
    report_cols = ("email", "ship_date", "quantity", "unit_price", "discount_pct")
    return sales.select("row_id", *ORDER_KEY, *report_cols).filter(~passes(rules))


def repeated_order_ids(sales: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the most frequently duplicated order IDs, treating null IDs as one group."""
    return duplicates.duplicate_groups(sales, ["order_id"], "duplicate_count").limit(
        limit
    )


def repeated_records(sales: DataFrame) -> DataFrame:
    """Return all duplicate groups by order key, price and quantity, compared as strings."""
    return duplicates.duplicate_groups(sales, [*ORDER_KEY, "unit_price", "quantity"])


def shared_emails(sales: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the emails shared by the most customer IDs."""
    shared = duplicates.find_shared_values(
        sales.filter(~is_blank("email")), "email", "customer_id"
    )
    return shared.limit(limit).toDF("email", "distinct_customers", "total_records")


def invalid_emails(sales: DataFrame) -> DataFrame:
    """Return rows with a malformed email, sorted by customer ID."""
    return _list_rule_violations(sales, email_rule(), "email").orderBy(
        "customer_id", "row_id"
    )


def invalid_prices(sales: DataFrame) -> DataFrame:
    """Return rows whose price is missing, zero, negative or has no numeric prefix."""
    return _list_rule_violations(sales, price_rule(), "unit_price")


def price_outliers(sales: DataFrame) -> DataFrame:
    """Return rows priced above 50 times the mean, highest first."""
    return prices_far_above(sales, mean_price(sales))


def prices_far_above(sales: DataFrame, mean: float | None) -> DataFrame:
    """Build the ``price_outliers`` report from a precomputed mean."""
    avg_price = lit(mean).cast("double")
    ratio = try_divide(parse_number_prefix("unit_price"), avg_price).alias(
        "price_multiple"
    )
    violations = _list_rule_violations(
        sales, outlier_rule(mean), "unit_price", avg_price.alias("avg_price"), ratio
    )
    return violations.orderBy(desc("price_multiple"), "row_id")


def invalid_quantities(sales: DataFrame) -> DataFrame:
    """Return rows whose quantity is missing, zero, negative or has no numeric prefix."""
    return _list_rule_violations(sales, quantity_rule(), "quantity")


def invalid_discounts(sales: DataFrame) -> DataFrame:
    """Return rows with a discount below 0 or above 100."""
    return _list_rule_violations(sales, discount_rule(), "discount_pct")


def early_shipments(sales: DataFrame) -> DataFrame:
    """Return orders shipped before their order date, largest difference first.

    ``days_diff`` is null if either date can't be parsed.
    """
    days_diff = datediff(parse_date("ship_date"), parse_date("order_date")).alias(
        "days_diff"
    )
    violations = _list_rule_violations(
        sales, date_order_rule(), "order_date", "ship_date", days_diff
    )
    return violations.orderBy("days_diff", "row_id")


def future_orders(sales: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return orders dated after the cutoff, latest first."""
    # ISO dates sort lexicographically, and a string predicate is pushed down to the Parquet scan.
    candidates_df = sales.filter(col("order_date") > cutoff.isoformat())
    violations = _list_rule_violations(
        candidates_df, future_date_rule(cutoff), "order_date"
    )
    return violations.orderBy(desc("order_date"), "row_id")


def count_province_spellings(sales: DataFrame, provinces: Provinces) -> DataFrame:
    """Count rows per province value; ``is_valid`` marks exact matches to a canonical name."""
    counts = profile.value_counts(sales, "province", "n_rows")
    resolved_df = provinces.canonical.resolve(counts, "province", "canonical")
    return resolved_df.select(
        "province", "n_rows", isnotnull("canonical").alias("is_valid")
    )


def nonstandard_provinces(sales: DataFrame, provinces: Provinces) -> DataFrame:
    """Return all non-canonical province values, including aliases, most frequent first."""
    return (
        count_province_spellings(sales, provinces)
        .filter("NOT is_valid")
        .select(
            "province",
            col("n_rows").alias("occurrences"),
            _issue_type_column(NON_STANDARD_PROVINCE),
        )
        .orderBy(desc("occurrences"), "province")
    )


def revenue_gaps(sales: DataFrame) -> DataFrame:
    """Return orders whose stored and recomputed revenue differ by more than a cent."""
    return find_revenue_mismatches(sales, REVENUE_COLUMNS).select(
        "row_id",
        "order_id",
        "customer_id",
        *AMOUNTS,
        _issue_type_column(REVENUE_MISMATCH)
    )


def dashboard_metrics(cutoff: date) -> list[DashboardMetric]:
    """Return the dashboard metrics. Unlike ``invalid_prices``, they don't count null prices."""
    critical = Severity.CRITICAL
    warning = Severity.WARNING
    is_invalid_price = parse_number_prefix("unit_price") <= 0
    return [
        DashboardMetric(
            "Missing Emails", "n_missing_email", critical, is_blank("email")
        ),
        DashboardMetric(
            "Invalid Prices", "n_invalid_price", critical, is_invalid_price
        ),
        DashboardMetric(
            "Future Dates", "n_future_date", critical, future_date_rule(cutoff).test
        ),
        DashboardMetric(
            "Ship Before Order", "n_ship_before_order", critical, date_order_rule().test
        ),
        DashboardMetric(
            "Invalid Discount", "n_invalid_discount", warning, discount_rule().test
        ),
    ]


def dashboard(sales: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Compute the six dashboard rows in one scan, sorted by severity, then count, descending."""
    return dashboard_report(_aggregate_metrics(sales, _dashboard_metrics_array(cutoff)))


def get_accepted_rows(sales: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Deduplicate by order key, keeping the first row only if it passes the acceptance rules.

    A rejected first row is never replaced by a later duplicate.
    """
    flagged = sales.withColumn("_admitted", passes(acceptance_rules(cutoff)))
    return (
        duplicates.keep_first(flagged, ORDER_KEY, ["row_id"])
        .filter("_admitted")
        .drop("_admitted")
    )


def clean_numbers(accepted_df: DataFrame) -> DataFrame:
    """Parse the numeric columns of accepted rows. Missing or out-of-range discounts become 0."""
    discount = parse_number_prefix("discount_pct")
    return accepted_df.withColumns(
        {
            "quantity": parse_integer_prefix("quantity"),
            "unit_price": parse_number_prefix("unit_price"),
            "discount_pct": default_if_out_of_range(
                discount, *DISCOUNT_RANGE, default=0.0
            ),
        }
    )


def clean_values(accepted_df: DataFrame, provinces: Provinces) -> DataFrame:
    """Parse the numeric columns and normalize the name, email and province of accepted rows."""
    resolved_df = provinces.for_audit.resolve(
        clean_numbers(accepted_df), "province", "_province"
    )
    return resolved_df.withColumns(
        {
            "customer_name": trim("customer_name"),
            "email": normalize_email("email"),
            "province": coalesce("_province", "province"),
        }
    ).drop("_province")


def clean_table(
    sales: DataFrame, provinces: Provinces, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the typed clean table, dropping the stored revenue because it may be stale."""
    return clean_values(get_accepted_rows(sales, cutoff), provinces).select(
        "row_id", *CLEAN_COLUMNS
    )


def verify_clean(df: DataFrame, raw_count: Column) -> DataFrame:
    """Return one row with the clean table's row count, retention rate and recomputed revenue."""
    revenue = col("quantity") * col("unit_price") * (1 - col("discount_pct") / 100)
    totals_df = df.agg(
        count("*").alias("clean_records"), F.sum(revenue).alias("total_revenue")
    )
    summary_df = totals_df.withColumn("n_raw", raw_count)
    retention_pct = percent("clean_records", "n_raw", 1).alias("retention_pct")
    return summary_df.select("clean_records", retention_pct, "total_revenue")


def _aggregate_metrics(sales: DataFrame, *figures: Column) -> DataFrame:
    return sales.agg(count("*").alias("n_rows"), *figures)


def _null_metrics() -> Column:
    return map_of({column: count_if(isnull(column)) for column in KEY_COLUMNS}).alias(
        "nulls"
    )


def _blank_metrics() -> Column:
    return map_of(
        {column: count_if(is_blank(column)) for column in CONTACT_COLUMNS}
    ).alias("blanks")


def _dashboard_metrics_array(cutoff: date) -> Column:
    total_metric = DashboardMetric("Total Records", "n_rows", Severity.INFO, lit(True))
    metric_structs = (
        struct(
            lit(metric.check_name).alias("check_name"),
            lit(metric.severity.name).alias("severity"),
            lit(metric.severity.value).alias("rank"),
            count_if(metric.test).alias("affected"),
        )
        for metric in (total_metric, *dashboard_metrics(cutoff))
    )
    return array(*metric_structs).alias("dashboard")


def _list_rule_violations(
    sales: DataFrame, rule: Rule, *detail_cols: ColumnLike
) -> DataFrame:
    violations = sales.filter(rule.test)
    return violations.select(
        "row_id",
        "order_id",
        "customer_id",
        *detail_cols,
        _issue_type_column(rule.issue)
    )


def _issue_type_column(issue: Issue) -> Column:
    return lit(issue.code).alias("issue_type")
