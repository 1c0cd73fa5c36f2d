"""Repair under the validation rules: deduplicate, quarantine unrepairable rows, clean the rest.

Deduplication runs first, on the raw values. If a record's first occurrence is quarantined, later
occurrences still count as duplicates and don't replace it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    rint,
    struct,
    try_divide,
    try_element_at,
    when,
)

from rowsieve.functions.columns import is_true, map_of
from rowsieve.functions.numeric import percent
from rowsieve.functions.parsing import extract_integer, parse_number
from rowsieve.functions.text import strip
from rowsieve.operators.duplicates import keep_first
from rowsieve.operators.flagging import flag_rows, has_issue, is_flagged, passes
from rowsieve.operators.reports import count_rows_where
from rowsieve.plans import validation
from rowsieve.plans.provinces import Provinces
from rowsieve.plans.sales import DEFAULT_CUTOFF, RAW_COLUMNS, sales_schema

KEPT = "kept"
QUARANTINED = "quarantined"
DUPLICATE = "duplicate"
BLOCKING_ISSUES = (
    validation.INVALID_PRICE,
    validation.FUTURE_DATE,
    validation.SHIP_BEFORE_ORDER,
)
REPAIRED_SCHEMA = sales_schema(quantity="bigint")
REMEDIATED_SCHEMA = f"row_id bigint, {REPAIRED_SCHEMA}"
QUARANTINED_SCHEMA = (
    f"row_id bigint, {validation.EVIDENCE_SCHEMA}, order_id string, customer_id string"
)

_REMOVAL_ACTIONS = {DUPLICATE: "remove_duplicate", QUARANTINED: "quarantine"}
_REPAIR_ACTIONS = {
    "province": "standardize_province",
    "customer_name": "strip_name",
    "quantity": "extract_quantity",
}


def with_disposition(flagged: DataFrame) -> DataFrame:
    """Add ``disposition`` to flagged rows. Only duplicates and blocking issues exclude a row."""
    disposition = (
        when(~is_flagged(), KEPT)
        .when(has_issue(validation.DUPLICATE), DUPLICATE)
        .when(has_issue(*BLOCKING_ISSUES), QUARANTINED)
        .otherwise(KEPT)
    )
    return flagged.withColumn("disposition", disposition)


def route_sales(sales: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Add ``disposition`` to raw rows, running only the checks that determine it."""
    rules = [validation.duplicate_rule(), *validation.blocking_rules(cutoff)]
    flagged = flag_rows(validation.with_parsed_values(sales), rules)
    return with_disposition(flagged).drop("issues", "severity")


def repair_expressions() -> dict[str, Column]:
    """Return the safe repair expressions by column. Requires ``province_std`` in the input."""
    return {
        "province": coalesce("province_std", "province"),
        "customer_name": strip("customer_name"),
        "quantity": extract_integer("quantity"),
    }


def get_repaired_rows(routed: DataFrame) -> DataFrame:
    """Return the retained rows with repairs applied."""
    return routed.filter(col("disposition") == KEPT).withColumns(repair_expressions())


def get_quarantined_rows(routed: DataFrame) -> DataFrame:
    """Return the quarantined rows unchanged."""
    return routed.filter(col("disposition") == QUARANTINED)


def get_retained_rows(sales: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return the retained rows without repairs, partially deduplicating before the shuffle."""
    parsed = validation.with_parsed_values(sales)
    validated = parsed.withColumn("_fit", passes(validation.blocking_rules(cutoff)))
    deduplicated = keep_first(validated, validation.RECORD_KEY, ["row_id"])
    return deduplicated.filter("_fit").drop("_fit")


def remediate(
    sales: DataFrame, provinces: Provinces, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the repaired sales table directly from the raw table. Revenue isn't recomputed."""
    retained = validation.with_province(get_retained_rows(sales, cutoff), provinces)
    return retained.withColumns(repair_expressions()).select(*RAW_COLUMNS)


def funnel(routed: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return a single row with the row count at each step and the retention percentage."""
    disposition = col("disposition")
    counts = routed.agg(
        count_rows_where(lit(True), weight).alias("n_original"),
        count_rows_where(disposition != DUPLICATE, weight).alias("n_after_dedup"),
        count_rows_where(disposition == QUARANTINED, weight).alias("n_quarantined"),
        count_rows_where(disposition == KEPT, weight).alias("n_final"),
    )
    return counts.withColumn("retention_pct", percent("n_final", "n_original", 1))


def before_and_after(sales: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Compute the same defect metrics for the raw and repaired tables.

    Repair can also introduce defects: ``a few`` becomes a missing quantity, and ``5 units``
    can become a duplicate of ``5``.
    """
    repaired = get_retained_rows(sales, cutoff).withColumn(
        "quantity", repair_expressions()["quantity"]
    )
    before = _count_defects(validation.with_parsed_values(sales), cutoff, "n_before")
    return before.join(_count_defects(repaired, cutoff, "n_after"), "metric")


def _count_defects(parsed: DataFrame, cutoff: date, output_col: str) -> DataFrame:
    invalid_price, future_date, ship_before_order = (
        is_true(rule.test).cast("int") for rule in validation.blocking_rules(cutoff)
    )
    null_count = sum(
        isnull(column).cast("int") for column in validation.REQUIRED_COLUMNS
    )
    counts_by_key = parsed.groupBy(*validation.RECORD_KEY).agg(
        count("*").alias("rows"),
        F.sum(null_count).alias("missing"),
        F.sum(invalid_price).alias("bad_prices"),
        F.sum(future_date + ship_before_order).alias("bad_dates"),
    )
    metrics = {
        "Total Records": F.sum("rows"),
        "Missing Values": F.sum("missing"),
        "Duplicates": F.sum("rows") - count("*"),
        "Invalid Prices": F.sum("bad_prices"),
        "Date Errors": F.sum("bad_dates"),
    }
    totals = counts_by_key.agg(map_of(metrics).alias("metrics"))
    return totals.select(explode("metrics").alias("metric", output_col)).fillna(0)


def repair_trail(
    sales: DataFrame, provinces: Provinces, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build an audit trail with one entry per removed row and per changed cell.

    Replaying it on the raw table reproduces the repaired table.
    """

    def build_step(action: Column, old: Column, new: Column) -> Column:
        return struct(
            action.alias("action"), old.alias("old_value"), new.alias("new_value")
        )

    null_value = lit(None).cast("string")
    removal = build_step(
        try_element_at(map_of(_REMOVAL_ACTIONS), "disposition"), null_value, null_value
    )
    changes = []
    for column, repaired in repair_expressions().items():
        old, new = col(column), repaired.cast("string")
        changes.append(
            when(
                ~old.eqNullSafe(new), build_step(lit(_REPAIR_ACTIONS[column]), old, new)
            )
        )
    steps = when(col("disposition") == KEPT, array(*changes)).otherwise(array(removal))
    routed = validation.with_province(route_sales(sales, cutoff), provinces)
    audit_trail = routed.select("row_id", explode(steps).alias("step"))
    return audit_trail.filter("step IS NOT NULL").select("row_id", "step.*")


def summarize_revenue_by_disposition(routed: DataFrame) -> DataFrame:
    """Sum billed revenue by category and disposition, with its percentage of the category total.

    Whole-cent amounts are summed in cents to avoid floating-point error, so their sum is
    order-independent and exactly 0 when refunds offset sales.
    """
    amount = col("amount")
    cents = rint(amount * 100)
    is_whole_cents = cents / 100 == amount
    parsed = routed.withColumn("amount", parse_number("revenue"))
    totals = parsed.groupBy("category", "disposition").agg(
        count("*").alias("n_rows"),
        count_if(amount.isNull()).alias("n_unreadable"),
        F.sum(when(is_whole_cents, cents).otherwise(0)).alias("cents"),
        F.sum(when(~is_whole_cents, amount).otherwise(0)).alias("rest"),
    )
    # After aggregation, each window partition has at most three rows.
    window = Window.partitionBy("category")
    revenue = col("cents") / 100 + col("rest")
    category_total = F.sum("cents").over(window) / 100 + F.sum("rest").over(window)
    metrics = {
        "total_revenue": revenue,
        "pct_of_category": 100 * try_divide(revenue, category_total),
    }
    return totals.withColumns(metrics).drop("cents", "rest")
