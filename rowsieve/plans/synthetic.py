"""Generate clean synthetic sales data of any size, as a baseline for testing rules."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    format_string,
    lit,
    lower,
    lpad,
    replace,
    when,
)

from rowsieve.functions.columns import date_literal
from rowsieve.functions.draws import Dice
from rowsieve.functions.numeric import from_cents
from rowsieve.plans.sales import SALES_COLUMNS, with_revenue

FIRST_ORDER_DAY = date(2022, 1, 1)
LAST_ORDER_DAY = date(2024, 6, 30)
FIRST_ORDER_NUMBER = 10_000

# Values to sample from for the categorical columns.
PROVINCES = (
    "Ontario",
    "Quebec",
    "British Columbia",
    "Alberta",
    "Manitoba",
    "Saskatchewan",
    "Nova Scotia",
    "New Brunswick",
)
CATEGORIES = (
    "Audio",
    "Camping",
    "Footwear",
    "Kitchenware",
    "Lighting",
    "Pet Care",
    "Stationery",
    "Tools & Hardware",
)
STATUSES = ("Completed", "Pending", "Shipped", "Cancelled", "Returned")
DISCOUNTS = (0, 5, 10, 15, 20)

# Build names from syllables and use reserved domains to avoid identifying real people.
_NAME_PREFIXES = (
    "Bel",
    "Cor",
    "Dun",
    "Fal",
    "Gil",
    "Hes",
    "Lor",
    "Mer",
    "Nol",
    "Pel",
    "Ras",
    "Tov",
)
_NAME_SUFFIXES = ("ada", "ek", "ion", "ira", "olt", "una", "wick", "yss")
_EMAIL_DOMAINS = (
    "example.com",
    "example.net",
    "example.org",
    "mail.example",
    "shop.test",
)


def synthesize_sales(keys: DataFrame, key_col: str, seed: int) -> DataFrame:
    """Generate one typed order per integer key.

    The key is returned as ``source_key``. All other values depend only on the key and the seed.
    """
    rng = Dice("source_key", seed)

    def random_digits(label: str, low: int, high: int, width: int) -> Column:
        return lpad(rng.integer(label, low, high), width, "0")

    def random_name(label: str) -> Column:
        return concat(
            rng.choice(label, _NAME_PREFIXES),
            rng.choice(f"{label} ending", _NAME_SUFFIXES),
        )

    day_offset = rng.integer("day", 0, (LAST_ORDER_DAY - FIRST_ORDER_DAY).days)
    area_code = random_digits("area code", 200, 999, 3)
    line_number = random_digits("line", 100, 199, 4)
    base_orders = keys.select(
        col(key_col).cast("bigint").alias("source_key")
    ).withColumns(
        {
            "order_id": _format_order_id(col("source_key")),
            "customer_id": concat(lit("CUST"), random_digits("customer", 1, 2000, 5)),
            "customer_name": concat_ws(
                " ", random_name("given name"), random_name("family name")
            ),
            "phone": concat(lit("+1-"), area_code, lit("-555-"), line_number),
            "province": rng.choice("province", PROVINCES),
            "category": rng.choice("category", CATEGORIES),
            "quantity": rng.integer("quantity", 1, 20),
            "unit_price": from_cents(rng.integer("price", 500, 50_000)).cast(
                "decimal(10,2)"
            ),
            "discount_pct": rng.choice("discount", DISCOUNTS),
            "order_date": date_add(date_literal(FIRST_ORDER_DAY), day_offset),
            "status": rng.choice("status", STATUSES),
            "sales_rep": concat(lit("REP"), random_digits("rep", 1, 50, 3)),
        }
    )
    mailbox = replace(lower("customer_name"), lit(" "), lit("."))
    domain = rng.choice("domain", _EMAIL_DOMAINS)
    orders = base_orders.withColumns(
        {
            "email": concat(
                mailbox, random_digits("mailbox", 1, 99, 2), lit("@"), domain
            ),
            "product_name": concat(
                "category", lit(" Item "), random_digits("item", 1, 200, 3)
            ),
            "ship_date": date_add("order_date", rng.integer("shipping", 1, 14)),
        }
    )
    return with_revenue(orders).select("source_key", *SALES_COLUMNS)


def _format_order_id(key: Column) -> Column:
    """Return ``ORD`` plus the order number, zero-padded to six digits.

    Longer numbers are never truncated and don't overflow.
    """
    number = key.cast("decimal(20,0)") + FIRST_ORDER_NUMBER
    padded = format_string("%06d", number.cast("bigint"))
    formatted = when(F.abs(number) < 100_000, padded).otherwise(number.cast("string"))
    return concat(lit("ORD"), formatted)
