"""Detect orders re-entered with changed values, which an exact duplicate check can miss."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    arrays_overlap,
    equal_null,
    expr,
    struct,
    when,
)

from rowsieve.functions.columns import array_of
from rowsieve.functions.parsing import parse_number
from rowsieve.operators.duplicates import with_first_values, with_duplicate_flag
from rowsieve.operators.flagging import SEPARATOR
from rowsieve.plans.sales import SALES_COLUMNS
from rowsieve.plans.validation import RECORD_KEY
from rowsieve.sources.workspace import materialize

COMPARED_COLUMNS = tuple(column for column in SALES_COLUMNS if column != "order_id")


def find_changed_duplicates(sales: DataFrame) -> DataFrame:
    """Return rows that differ from the first row with their order ID, listing the changed columns.

    ``missed`` is true if the duplicate check doesn't flag the row. Each row is compared only with
    the first row of its order, never pairwise with the others.
    """
    orders = sales.filter("order_id IS NOT NULL").select(
        "row_id", "order_id", struct(*COMPARED_COLUMNS).alias("own")
    )
    first_cols = {"first_row_id": "row_id", "first": "own"}
    changed_df = with_first_values(orders, ["order_id"], ["row_id"], first_cols).filter(
        "own <> first"
    )
    diff_exprs = [
        when(~equal_null(f"own.{column}", f"first.{column}"), column)
        for column in COMPARED_COLUMNS
    ]
    diff_df = changed_df.select(
        "*",
        "own.*",
        parse_number("own.unit_price").alias("price_num"),
        array_compact(array(*diff_exprs)).alias("changed"),
    )
    same_price = equal_null("price_num", parse_number("first.unit_price"))
    same_key = same_price & ~arrays_overlap("changed", array_of(RECORD_KEY))
    reentries_df = diff_df.select(
        "row_id", "first_row_id", *RECORD_KEY, "changed", same_key.alias("same_key")
    )
    # Exact duplicates share the first row's record key, so any other key can only be duplicated
    # within this small set of changed rows.
    flagged_df = with_duplicate_flag(
        materialize(reentries_df, "reentries"), RECORD_KEY, "row_id", "repeat"
    )
    return flagged_df.select(
        "row_id",
        "order_id",
        "first_row_id",
        array_size("changed").alias("n_different"),
        array_join("changed", SEPARATOR).alias("different_columns"),
        expr("NOT (same_key OR repeat)").alias("missed"),
    )
