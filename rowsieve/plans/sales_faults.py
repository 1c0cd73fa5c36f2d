"""Inject faults into sales data and measure the detection recall of the validation rules."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    try_element_at,
)

from rowsieve.functions.columns import date_literal, map_of
from rowsieve.functions.draws import Dice
from rowsieve.operators import faults
from rowsieve.operators.faults import Fault, FaultFactory
from rowsieve.operators.flagging import has_issue, issue_codes
from rowsieve.plans import validation
from rowsieve.plans.sales import SALES_COLUMNS, with_revenue
from rowsieve.plans.synthetic import LAST_ORDER_DAY
from rowsieve.sources.tables import cast_to_strings

DEFAULT_SEED = 42
COPY_CHANCE, COPY_DRAWS = 0.015, 2
NULL_RATES = {
    "null_email": ("email", 0.03),
    "null_phone": ("phone", 0.026),
    "null_province": ("province", 0.014),
    "null_customer": ("customer_id", 0.01),
}

# Known invalid values to sample from, and the provinces that get variant spellings.
BAD_EMAILS = (
    "notanemail",
    "user@",
    "@example.com",
    "user@example",
    "user.example.com",
    "user@ example.com",
    "USER@@EXAMPLE.COM",
    "user@.com",
    "",
    "  ",
)
BAD_PHONES = (
    "1234567",
    "123-456",
    "(416) abc-1234",
    "00000000000",
    "N/A",
    "none",
    "123456789012345",
    "416.123.",
    "phone number",
)
BAD_DISCOUNTS = (-10, -5, 101, 150, 999)
PROVINCES_WITH_VARIANTS = ("Ontario", "Quebec", "British Columbia", "Alberta")

# The issue each fault should trigger. Faults that aren't listed have no check.
EXPECTED_ISSUE_BY_FAULT = {
    "null_email": validation.MISSING["email"],
    "null_customer": validation.MISSING["customer_id"],
    faults.COPY: validation.DUPLICATE,
    "bad_email": validation.INVALID_EMAIL,
    "province_variant": validation.INVALID_PROVINCE,
    "negative_price": validation.INVALID_PRICE,
    "zero_quantity": validation.INVALID_QTY,
    "huge_price": validation.PRICE_OUTLIER,
    "early_ship": validation.SHIP_BEFORE_ORDER,
    "unit_suffix": validation.INVALID_QTY,
    "future_order": validation.FUTURE_DATE,
    "padded_name": validation.WHITESPACE,
    "orphan_customer": validation.REF_INTEGRITY,
    "bad_discount": validation.INVALID_DISCOUNT,
}


class SalesFaults:
    """Fault definitions for orders that have a unique ``sale_id``."""

    def __init__(self, seed: int = DEFAULT_SEED) -> None:
        self.dice = Dice("sale_id", seed)
        self._make = FaultFactory(self.dice)

    def nulls(self) -> list[Fault]:
        """Return faults that null the email, phone, province or customer id, at most one per row."""
        return self._make.nulls(NULL_RATES)

    def bad_email(self) -> Fault:
        """Return a fault that injects a malformed or blank email address."""
        return self._make.bad_value("bad_email", "email", 0.04, BAD_EMAILS)

    def bad_phone(self) -> Fault:
        """Return a fault that injects a malformed phone number."""
        return self._make.bad_value("bad_phone", "phone", 0.036, BAD_PHONES)

    def zero_quantity(self) -> Fault:
        """Return a fault that sets the quantity to 0."""
        return self._make.bad_value("zero_quantity", "quantity", 0.01, [0])

    def bad_discount(self) -> Fault:
        """Return a fault that injects a discount outside the 0-100 range."""
        return self._make.bad_value(
            "bad_discount", "discount_pct", 0.014, BAD_DISCOUNTS
        )

    def province_variant(self) -> Fault:
        """Return a fault that injects a variant province spelling. Call ``with_variants`` first."""
        return self._make.variant("province_variant", "province", 0.12, "variant")

    def negative_price(self) -> Fault:
        """Return a fault that injects a negative price."""
        return self._make.amount(
            "negative_price", "unit_price", 0.016, Decimal(-500), Decimal(-1)
        )

    def huge_price(self) -> Fault:
        """Return a fault that injects an outlier at least 100 times the highest clean price."""
        low, high = Decimal(50_000), Decimal(999_999)
        return self._make.amount("huge_price", "unit_price", 0.006, low, high)

    def early_ship(self) -> Fault:
        """Return a fault that sets the ship date up to 30 days before the order date."""
        return self._make.date_shift(
            "early_ship", "ship_date", 0.024, "order_date", (-30, -1)
        )

    def future_order(self) -> Fault:
        """Return a fault that sets the order date up to a year after ``LAST_ORDER_DAY``.

        The ship date is left unchanged.
        """
        last_day = date_literal(LAST_ORDER_DAY)
        return self._make.date_shift(
            "future_order", "order_date", 0.012, last_day, (1, 365)
        )

    def unit_suffix(self) -> Fault:
        """Return a fault that appends a unit to the quantity, which must already be a string."""
        return self._make.affix("unit_suffix", "quantity", 0.02, "", " units")

    def padded_name(self) -> Fault:
        """Return a fault that adds leading and trailing spaces to the customer name."""
        return self._make.affix("padded_name", "customer_name", 0.03, "  ", "  ")

    def orphan_customer(self) -> Fault:
        """Return a fault that replaces the customer id with a placeholder."""
        id_range = (99_000, 99_999)
        return self._make.orphan_key(
            "orphan_customer", "customer_id", 0.018, "CUST%d", id_range
        )

    def with_copies(self, orders: DataFrame) -> DataFrame:
        """Add duplicates by appending two independent samples of the orders."""
        return faults.add_duplicates(orders, self.dice, COPY_CHANCE, COPY_DRAWS)

    def with_variants(self, orders: DataFrame, aliases: DataFrame) -> DataFrame:
        """Add ``variant``, the spelling to inject if ``province_variant`` selects the order."""
        eligible_aliases = aliases.filter(
            col("province").isin(*PROVINCES_WITH_VARIANTS)
        )
        spellings = eligible_aliases.select(
            "province", col("spelling").alias("variant")
        )
        return faults.sample_spelling_variants(orders, self.dice, spellings)


def build_clean_dataset(trusted: DataFrame) -> DataFrame:
    """Add revenue to typed orders and cast them to strings. Later faults don't affect revenue."""
    return cast_to_strings(with_revenue(trusted), SALES_COLUMNS).select(
        "sale_id", *SALES_COLUMNS
    )


def build_dirty_dataset(
    trusted: DataFrame, aliases: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject every fault type into the clean dataset and add a random ``shuffle_key`` per row.

    Rows are duplicated after null injection and before the remaining faults, which apply only to
    the original rows. This produces near-duplicates.
    """
    sales_faults = SalesFaults(seed)
    remaining_faults = [
        sales_faults.bad_email(),
        sales_faults.bad_phone(),
        sales_faults.province_variant(),
        sales_faults.negative_price(),
        sales_faults.zero_quantity(),
        sales_faults.huge_price(),
        sales_faults.early_ship(),
        sales_faults.unit_suffix(),
        sales_faults.future_order(),
        sales_faults.padded_name(),
        sales_faults.orphan_customer(),
        sales_faults.bad_discount(),
    ]
    copy_no = col("copy_no")
    is_original = copy_no == 0
    with_nulls = faults.inject_faults(
        build_clean_dataset(trusted), sales_faults.nulls()
    )
    with_duplicates = sales_faults.with_copies(
        sales_faults.with_variants(with_nulls, aliases)
    )
    dirty = faults.inject_faults(
        with_duplicates, [fault.only_where(is_original) for fault in remaining_faults]
    )
    sort_key = faults.shuffle_key(sales_faults.dice, copy_no, COPY_DRAWS).alias(
        "shuffle_key"
    )
    return dirty.select("sale_id", "copy_no", sort_key, "faults", *SALES_COLUMNS)


def detection_recall(flagged: DataFrame) -> DataFrame:
    """Compute recall per fault: the fraction of affected rows flagged with the expected issue.

    ``flagged`` is the dirty dataset after validation. If a copy is loaded before its original, the
    original is flagged instead, so a copy counts as detected when any row with the same
    ``sale_id`` is flagged as a duplicate.
    """
    is_duplicate = has_issue(validation.DUPLICATE)
    affected = flagged.filter((col("faults") != "") | is_duplicate)
    # Window partitions are small: one original and at most COPY_DRAWS copies per sale.
    sale_has_duplicate = F.max(is_duplicate).over(Window.partitionBy("sale_id"))
    expected_codes = map_of(
        {fault: issue.code for fault, issue in EXPECTED_ISSUE_BY_FAULT.items()}
    )
    is_detected = array_contains(
        issue_codes(), try_element_at(expected_codes, "fault")
    ) | ((col("fault") == faults.COPY) & col("sale_repeated"))
    return (
        affected.withColumn("sale_repeated", sale_has_duplicate)
        .withColumn("fault", explode(faults.fault_names()))
        .groupBy("fault")
        .agg(count("*").alias("n_planted"), count_if(is_detected).alias("n_caught"))
        .withColumn("recall", col("n_caught") / col("n_planted"))
    )
