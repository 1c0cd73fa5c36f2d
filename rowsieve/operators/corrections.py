"""Apply manual cell-level corrections to a table of string columns.

An edit has ``correction_id``, ``row_id``, ``column_name``, ``new_value`` and ``corrected_at``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    map_entries,
    map_from_entries,
    nvl2,
    struct,
    transform,
    try_element_at,
)

from rowsieve.functions.columns import map_of
from rowsieve.operators.duplicates import keep_first


def get_latest_edits(corrections: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest edit for each cell in ``columns``, breaking ties by highest id."""
    applicable_edits = corrections.filter(col("column_name").isin(*columns))
    newest_first = [desc("corrected_at"), desc("correction_id")]
    return keep_first(applicable_edits, ["row_id", "column_name"], newest_first)


def apply_corrections(
    df: DataFrame, corrections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Overwrite cells with their latest edit, even if null. Edits that match no row are ignored.

    Adds ``edits``, an array of the edits applied to the row, each with the ``old_value``. It has
    at most one element per column, however often a cell was edited.
    """
    edit_entry = struct("column_name", struct("correction_id", "new_value"))
    row_edits = (
        get_latest_edits(corrections, columns)
        .groupBy("row_id")
        .agg(map_from_entries(collect_list(edit_entry)).alias("_edits"))
    )
    old_values = map_of({column: col(column) for column in columns})
    audit_log = transform(
        map_entries("_edits"),
        lambda entry: struct(
            entry["value"]["correction_id"].alias("correction_id"),
            entry["key"].alias("column_name"),
            try_element_at(old_values, entry["key"]).alias("old_value"),
            entry["value"]["new_value"].alias("new_value"),
        ),
    )
    column_edits = {column: try_element_at("_edits", lit(column)) for column in columns}
    updates = {
        name: nvl2(edit, edit["new_value"], name) for name, edit in column_edits.items()
    }
    joined = df.join(row_edits, "row_id", "left").withColumn(
        "edits", coalesce(audit_log, array())
    )
    return joined.withColumns(updates).drop("_edits")
